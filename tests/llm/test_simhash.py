"""Test SimHash fingerprints, trie pair search and near-duplicate groups against brute force."""

import random
from itertools import combinations

import pytest
import xxhash

from cuadre.llm.queries import near_duplicate_components
from cuadre.llm.simhash import (
    drop_near_duplicates,
    find_similar_fingerprints,
    group_near_duplicates,
)
from tests.comparison import assert_same_rows, brute_force_connected_components
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    split_on_whitespace,
    with_conflicting_columns,
)


def simhash(text):
    words = split_on_whitespace(text)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), seed=42) for s in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_groups_match_brute_force(spark, make_corpus):
    words = generate_text(1, 1500).split()
    truncated_rows = [(200 - n, " ".join(words[3 * n :])) for n in range(60)]
    rows = (
        EDGE_CASE_ROWS
        + truncated_rows
        + [(300 + n, generate_text(2, 40)) for n in range(40)]
    )
    fingerprints = [simhash(text) for _, text in rows]
    roots = brute_force_connected_components(
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if hamming_distance(a, b) <= 2
        ]
    )
    assert any(hamming_distance(fp, roots[fp]) > 2 for fp in fingerprints)

    def get_component_id(fingerprint):
        ids = [
            i
            for (i, _), fp in zip(rows, fingerprints)
            if roots[fp] == roots[fingerprint] and i is not None
        ]
        return min(ids, default=None)

    corpus = make_corpus(documents=with_conflicting_columns(documents(spark, rows)))
    expected = [
        (i, f"{fp:016x}", get_component_id(fp))
        for (i, _), fp in zip(rows, fingerprints)
    ]
    assert_same_rows(near_duplicate_components(spark, corpus), expected)


@pytest.mark.parametrize(("max_distance", "subtree_size"), [(3, 10_000), (2, 170)])
def test_trie_finds_each_pair_within_max_distance_once(
    spark, max_distance, subtree_size
):
    rng = random.Random(5)
    fingerprints = set()
    for centre, size in [(0, 60), (2**64 - 1, 60), (rng.getrandbits(64), 300)]:
        for _ in range(size):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
            )
    fingerprints = [fp - 2**64 * (fp >> 63) for fp in fingerprints | {1, 2, 3, 2**63}]
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    actual = list(
        map(
            sorted,
            find_similar_fingerprints(
                fingerprints_df, max_distance, subtree_size
            ).collect(),
        )
    )
    expected = [
        sorted(pair)
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert len(expected) > 500
    assert_same_rows(actual, expected)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(3, 50)
    rows = [
        (5, text),
        (4, text.replace(" ", "\n")),
        (None, text),
        (7, "twice"),
        (7, "twice"),
    ]
    rows += [
        (8, "one id"),
        (8, "two texts"),
        (None, "no id at all"),
        (10, None),
        (9, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [rows[n] for n in (1, 3, 5, 6, 7, 9)]
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
