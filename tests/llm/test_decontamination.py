"""Test window fingerprints, the Hamming index and contamination matches against brute force."""

import math
import random
import re
from collections import Counter

import pytest
import xxhash

from cuadre.llm.decontamination import (
    MatchConfig,
    _fingerprint_items,
    drop_contaminated,
    find_contamination,
    compute_window_fingerprints,
    join_within_hamming_radius,
)
from cuadre.llm.queries import benchmark_contamination
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.metering import capture_io_metrics

ITEMS_SCHEMA = "item_id long, text string"


def to_signed_int64(value):
    return value - 2**64 * (value >> 63)


def split_words(text):
    """Split text into lowercase words. Han is the only unspaced script these tests cover."""
    return re.findall(r"[一-鿿]|[^\W_一-鿿]+", (text or "").lower())


def make_shingles(words, length):
    return [tuple(words[n : n + length]) for n in range(len(words) - length + 1)]


def brute_force_matches(rows, items):
    """Return the best window similarity of each document-item pair that meets the threshold."""
    items = [
        (item_id, words) for item_id, text in set(items) if (words := split_words(text))
    ]
    items = [
        (item_id, make_shingles(words, min(len(words), 5))) for item_id, words in items
    ]
    item_frequency = Counter(
        shingle for _, shingles in items for shingle in set(shingles)
    )
    lengths = set(map(len, item_frequency))

    def idf_weight(shingles):
        return sum(
            math.log1p(len(items) / item_frequency[shingle]) for shingle in shingles
        )

    matches = []
    for doc_id, text in set(rows):
        by_length = {
            length: make_shingles(split_words(text), length) for length in lengths
        }
        shared = {
            shingle
            for doc_shingles in by_length.values()
            for shingle in doc_shingles
            if shingle in item_frequency
        }
        for item_id, shingles in items:
            if shared.intersection(shingles):
                item_shingles, doc_shingles = set(shingles), by_length[len(shingles[0])]
                windows = (
                    doc_shingles[n : n + len(shingles)]
                    for n in range(len(doc_shingles))
                )
                similarity = max(
                    idf_weight(item_shingles.intersection(w)) for w in windows
                ) / idf_weight(item_shingles)
                matches.append((doc_id, item_id, round(similarity, 9)))
    return [match for match in matches if match[2] >= 0.8]


def test_sample_matches_brute_force(spark, sample_dir):
    items = map(tuple, spark.read.parquet(f"{sample_dir}/benchmark.parquet").collect())
    expected = brute_force_matches(read_sample_texts(spark, sample_dir), items)
    assert len(expected) > 10
    assert_same_rows(
        benchmark_contamination(spark, sample_dir).drop("first_word"), expected
    )


@pytest.mark.parametrize(
    "lengths", [(14, 22, 29, 45, 130), (5, 6, 9, 30), (20, 33, 60)]
)
def test_copies_with_at_most_one_edit_match_brute_force(spark, lengths):
    items = [(length, generate_text(length, length)) for length in lengths]
    rows = []
    for _, item in items:
        words = item.split()
        for position in range(len(words)):
            for replacement in (
                [words[position]],
                [],
                ["other"],
                ["extra", words[position]],
            ):
                edited = " ".join(
                    words[:position] + replacement + words[position + 1 :]
                )
                seed = 1000 + len(rows)
                rows.append(
                    (
                        seed,
                        f"{generate_text(seed, seed % 7)} {edited} {generate_text(2 * seed, seed % 3)}",
                    )
                )
    actual = find_contamination(
        documents(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    assert_same_rows(actual.drop("first_word"), brute_force_matches(rows, items))


def apply_random_edits(rng, item, num_edits):
    words = item.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        word = words[position]
        words[position : position + 1] = rng.choice(
            [[], ["other"], ["extra", word], [word, word]]
        )
    return " ".join(words)


def test_copies_with_many_edits_match_brute_force(spark):
    rng = random.Random(5)
    items = [
        (length, generate_text(length, length))
        for length in (24, 27, 50, 64, 110, 200, 400)
    ]
    rows = []
    for length, item in items * 60:
        seed = 1000 + len(rows)
        edited = apply_random_edits(rng, item, length // 24 + rng.randrange(2))
        rows.append(
            (
                seed,
                f"{generate_text(seed, seed % 7)} {edited} {generate_text(2 * seed, seed % 3)}",
            )
        )
    expected = brute_force_matches(rows, items)
    assert 100 < len(expected) < len(rows) - 100
    actual = find_contamination(
        documents(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    assert_same_rows(actual.drop("first_word"), expected)


def assert_copies_equal_brute_force(spark, items, copies, at_least):
    rows = [
        (
            seed,
            f"{generate_text(seed, seed % 41)} {' '.join(words)} {generate_text(2 * seed, seed % 3)}",
        )
        for seed, words in enumerate(copies, 1000)
    ]
    expected = brute_force_matches(rows, items)
    assert len(expected) >= at_least
    actual = find_contamination(
        documents(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    assert_same_rows(actual.drop("first_word"), expected)


def test_swapped_halves_and_moved_sentences_match_brute_force(spark):
    rng = random.Random(6)
    items = [
        (length, generate_text(length, length)) for length in (24, 38, 59, 70, 130, 300)
    ]
    copies = []
    for length, item in items * 20:
        words = item.split()
        a, b, c = sorted(rng.sample(range(length + 1), 3))
        copies += [
            words[b:] + words[:b],
            words[:a] + words[b:c] + words[a:b] + words[c:],
        ]
    assert_copies_equal_brute_force(spark, items, copies, at_least=180)


def test_reordered_copies_of_repetitive_items_match_brute_force(spark):
    rng = random.Random(7)
    items, copies = [], []
    for phrase_length in range(1, 7):
        shared_phrase = generate_text(phrase_length, phrase_length).split()
        segments = [
            [f"w{phrase_length}x{segment}x{n}" for n in range(3)] + shared_phrase
            for segment in range(12)
        ]
        items.append((phrase_length, " ".join(sum(segments, shared_phrase))))
        for _ in range(30):
            a, b = rng.sample(range(len(segments)), 2)
            segments[a], segments[b] = segments[b], segments[a]
            copies.append(sum(segments, shared_phrase))
    repeated_phrase = generate_text(8, 6).split()
    items.append((8, " ".join(repeated_phrase * 10)))
    assert_copies_equal_brute_force(
        spark, items, [*copies, repeated_phrase + repeated_phrase[:3]], at_least=60
    )


def test_reports_best_match_and_ignores_distant_halves(spark):
    question = generate_text(60, 19)
    answer = generate_text(61, 19)
    swapped = f"{answer} {question}"
    filler = generate_text(62, 200)
    rows = [
        (1, f"{filler} {swapped} {filler} {swapped}"),
        (2, f"{swapped} {filler} {question} {answer}"),
        (3, f"{swapped} {swapped}"),
        (4, f"{answer} {filler} {question}"),
    ]
    benchmark = spark.createDataFrame([(9, f"{question} {answer}")], ITEMS_SCHEMA)
    expected = [(1, 9, 200, round(30 / 34, 9)), (2, 9, 238, 1.0), (3, 9, 19, 1.0)]
    assert_same_rows(find_contamination(documents(spark, rows), benchmark), expected)


def test_finds_question_without_shared_instruction_prefix(spark):
    instruction = generate_text(7, 25)
    items = [(n, f"{instruction} {generate_text(100 + n, 30)}") for n in range(200)]
    rows = [
        (
            n,
            f"{generate_text(n, n)} {generate_text(100 + n, 30)} {generate_text(50 + n, 9)}",
        )
        for n in range(8, 40)
    ]
    docs = documents(spark, [*rows, (99, instruction)])
    actual = find_contamination(docs, spark.createDataFrame(items, ITEMS_SCHEMA))
    expected = [
        (n, item_id, n, similarity)
        for n, item_id, similarity in brute_force_matches(rows, items)
    ]
    assert 10 < len(expected) < len(rows)
    assert_same_rows(actual, expected)


def test_short_items_and_items_without_spaces_match_brute_force(spark):
    question = "植物的光合作用在哪个细胞器中进行，它需要哪些原料？"
    texts = [
        "Define photosynthetic quantum yield",
        "Calvin cycle steps",
        "Name it",
        "Rubisco?",
    ]
    items = list(enumerate([*texts, question, "叶绿体", generate_text(1, 30)]))
    snippets = [text for _, text in items] + [
        question[:-3],
        question[:9],
        "ATP在叶绿体里",
        "叶绿素",
    ]
    snippets += [
        "define the photosynthetic quantum yield",
        "cycle steps Calvin",
        "rubiscos",
        "name",
    ]
    rows = [
        (
            100 * offset + n,
            f"{generate_text(n, offset)} {text} {generate_text(n, offset % 2)}",
        )
        for offset in range(5)
        for n, text in enumerate(snippets)
    ]
    expected = brute_force_matches(rows, items)
    assert len(expected) == 5 * (len(items) + 2)
    actual = find_contamination(
        documents(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    assert_same_rows(actual.drop("first_word"), expected)


def test_sharded_index_finds_all_items_without_shuffling_windows(spark):
    items = [(n, generate_text(n, 20 + n)) for n in range(30)]
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
    shuffle_bytes = []
    for clean_rows in (
        [],
        [(1000 + n, generate_text(1000 + n, 1000)) for n in range(100)],
    ):
        docs = documents(spark, items + clean_rows)
        with capture_io_metrics(spark) as metrics:
            actual = find_contamination(
                docs, benchmark, MatchConfig(broadcast_rows=30_000)
            ).collect()
        assert_same_rows(actual, [(n, n, 0, 1.0) for n, _ in items])
        shuffle_bytes.append(metrics.shuffled_bytes)
    assert (
        shuffle_bytes[1] - shuffle_bytes[0]
        < sum(len(text) for _, text in clean_rows) / 10
    )


def test_window_size_scales_with_item_length(spark):
    lengths = [30, 84, 150, 400, 3000, 20_000]
    items = spark.createDataFrame(
        [(n, generate_text(n, n).split(), n, n // 5, [4] * (n - 4)) for n in lengths],
        "item int, words array<string>, n_words int, may_lose int, break_costs array<int>",
    )
    max_sizes = (
        _fingerprint_items(items, MatchConfig())
        .groupBy("n_words")
        .max("size")
        .collect()
    )
    assert len(max_sizes) == len(lengths) and all(
        n / 2 < size < n for n, size in max_sizes
    )


def test_window_fingerprints_are_simhashes_of_bigrams(spark):
    words = generate_text(9, 70).split()
    hashes = [
        xxhash.xxh64_intdigest(
            second.encode(), xxhash.xxh64_intdigest(first.encode(), 42)
        )
        for first, second in zip(words, words[1:])
    ]

    def bitwise_majority(window_hashes):
        bits = [
            n
            for n in range(64)
            if 2 * sum(value >> n & 1 for value in window_hashes) > len(window_hashes)
        ]
        return to_signed_int64(sum(1 << n for n in bits))

    expected = [
        (start, size, bitwise_majority(hashes[start : start + size]))
        for size in (3, 55)
        for start in range(0, len(hashes) - size + 1, 2)
    ]
    words_df = spark.createDataFrame(
        [(words,), (words[:3],), ([],)], "words array<string>"
    )
    assert_same_rows(compute_window_fingerprints(words_df, [3, 55], stride=2), expected)


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(radius=3)])
def test_hamming_join_finds_each_pair_within_radius_once(spark, matching):
    rng = random.Random(3)
    targets = [rng.getrandbits(64) for _ in range(20)]
    fingerprints = [
        target ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(11)))
        for target in targets * 50
    ]
    windows = [
        (size, to_signed_int64(value)) for value in fingerprints for size in (9, 13)
    ]
    actual = join_within_hamming_radius(
        spark.createDataFrame(windows, "size int, fingerprint long"),
        spark.createDataFrame(
            [(9, to_signed_int64(t)) for t in targets], "size int, target long"
        ),
        matching,
    )
    expected_pairs = [
        (fp, t)
        for fp in fingerprints
        for t in targets
        if (fp ^ t).bit_count() <= matching.radius
    ]
    assert_same_rows(
        actual,
        [(9, to_signed_int64(fp), to_signed_int64(t)) for fp, t in expected_pairs],
    )


def test_handles_edge_case_rows_and_items(spark):
    item = generate_text(50, 30)
    items = [
        (1, item),
        (1, item),
        (None, item),
        (2, None),
        (3, ""),
        (4, "the same row twice"),
    ]
    benchmark = with_conflicting_columns(spark.createDataFrame(items, ITEMS_SCHEMA))
    reformatted_item = item.upper().replace(" ", "!!\n")
    contaminated_rows = [(1, f"a b {reformatted_item} {item}")] * 2
    contaminated_rows += [(None, item), (907, f"{generate_text(51, 9000)} {item}")]
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS + contaminated_rows)
    )
    match_offsets = [(1, 2), (None, 0), (907, 9000)]
    expected = [
        (doc_id, item_id, offset, 1.0)
        for doc_id, offset in match_offsets
        for item_id in (1, None)
    ]
    assert_same_rows(find_contamination(docs, benchmark), [*expected, (906, 4, 0, 1.0)])
    clean_df = drop_contaminated(docs, benchmark, MatchConfig(min_words=5))
    assert clean_df.columns == docs.columns
    assert_same_rows(
        clean_df, with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    )


def test_empty_benchmark_returns_no_matches(spark):
    docs = documents(spark, [(1, generate_text(1, 20))])
    assert (
        find_contamination(docs, spark.createDataFrame([], ITEMS_SCHEMA)).collect()
        == []
    )
