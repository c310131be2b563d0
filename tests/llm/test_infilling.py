"""Test fill-in-the-middle splits against plain slicing, plus round trips and chunk caching."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from cuadre.llm.chunks import (
    CODE_POINTS,
    LINES,
    WORDS,
    ChunkedTexts,
    ChunkCache,
    find_chunk_boundaries,
)
from cuadre.llm.infilling import InfillingConfig, restore_text, with_infilling
from cuadre.llm.queries import infilling_round_trip
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_FRAGMENTS,
    documents,
    generate_text,
    read_sample_texts,
    with_conflicting_columns,
)

PATTERNS = {CODE_POINTS: r"(?s).", WORDS: r"(?a)\S+\s*|\s+", LINES: r"[^\n]*\n|[^\n]+"}


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_infill(doc_id, text, config=InfillingConfig()):
    """Compute `(n_units, form, prefix_units, middle_units, output)` by slicing a list of units."""
    text, key = text or "", digest(f"{config.seed}:{'' if doc_id is None else doc_id}")
    units = re.findall(PATTERNS[config.unit], text)
    hash_values = [int(key[start : start + 8], 16) for start in (0, 8, 16, 24)]
    if (
        not text
        or any(m in text for m in config.markers.values())
        or hash_values[2] % 100 >= config.percent
    ):
        return len(units), "plain", None, None, text
    low, high = sorted(value % (len(units) + 1) for value in hash_values[:2])
    prefix = config.prefix + "".join(units[:low])
    suffix = config.suffix + "".join(units[high:])
    middle = config.middle + "".join(units[low:high])
    if hash_values[3] % 100 < config.suffix_first_percent:
        return len(units), "spm", low, high - low, suffix + prefix + middle
    return len(units), "psm", low, high - low, prefix + suffix + middle


def generate_edge_case_rows(count, max_fragments):
    rng = random.Random(count)
    fragments = [*EDGE_CASE_FRAGMENTS, "<", ">", "<P", "S>", "M", "<M"]
    return [
        (2000 + n, "".join(rng.choices(fragments, k=rng.randrange(max_fragments))))
        for n in range(count)
    ]


def test_outputs_match_reference_and_round_trip(spark, make_corpus, sample_dir):
    rows = [
        *read_sample_texts(spark, sample_dir),
        *EDGE_CASE_ROWS,
        *generate_edge_case_rows(400, 12),
    ]
    rows += [
        (3000 + n, f"has {marker} in it")
        for n, marker in enumerate(["<P>", "<S>", "<M>"])
    ]
    rows += [(4000 + n, "🙂" * 5000) for n in range(5)]
    corpus = make_corpus(documents=with_conflicting_columns(documents(spark, rows)))
    expected = [
        (doc_id, *reference[:4], digest(reference[4]), digest(text or ""))
        for doc_id, text in rows
        for reference in [reference_infill(doc_id, text)]
    ]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert_same_rows(infilling_round_trip(spark, corpus), expected)


@pytest.mark.parametrize("unit", [WORDS, LINES])
def test_supports_custom_units_markers_and_rates(spark, unit):
    config = InfillingConfig(
        7, 70, 50, unit, prefix="«pre»", middle="«mid»", suffix="«suf»"
    )
    rows = [*EDGE_CASE_ROWS, *generate_edge_case_rows(100, 900)]
    docs = with_conflicting_columns(documents(spark, rows))
    infilled = with_infilling(docs, config, name="score")
    assert infilled.columns == docs.columns
    assert_same_rows(infilled.drop("score"), docs.drop("score"))
    restored = restore_text(col("score.output"), col("score.form"), config)
    expected = [
        (doc_id, reference_infill(doc_id, text, config), text or "")
        for doc_id, text in rows
    ]
    assert_same_rows(infilled.select("doc_id", "score", restored), expected)


@pytest.mark.parametrize("unit", PATTERNS)
@pytest.mark.parametrize("max_bytes", [0, 20_000, 1 << 20])
def test_unit_offsets_are_correct_regardless_of_cache_size(unit, max_bytes):
    cache = ChunkCache(unit, max_bytes)
    for _, text in [
        *generate_edge_case_rows(4, 500) * 2,
        (0, "漢" * 1500),
        (0, " " * 2100),
        (0, ""),
    ]:
        sizes = [len(match.encode()) for match in re.findall(PATTERNS[unit], text)]
        chunked = ChunkedTexts(pa.array([text] * (len(sizes) + 1)), cache)
        assert set(chunked.counts) == {len(sizes)}
        assert list(chunked.bytes_in(np.arange(len(sizes) + 1))) == list(
            np.cumsum([0, *sizes])
        )


def test_shared_passage_is_scanned_once_regardless_of_offset():
    passage = generate_text(1, 5000)
    cache = ChunkCache(CODE_POINTS)
    for n in range(20):
        text = f"{generate_text(100 + n, n)} {passage} {generate_text(200 + n, 5)}"
        assert list(ChunkedTexts(pa.array([text]), cache).counts) == [len(text)]
    assert cache.bytes_scanned < 2 * len(passage.encode())


@pytest.mark.parametrize("byte", range(0, 256, 5))
def test_chunk_sizes_are_bounded_for_repeated_bytes(byte):
    sizes = np.diff(
        find_chunk_boundaries(bytes([byte]) * 10_000, np.array([0, 10_000]))
    )
    assert sizes.max() <= 2048 and len(sizes) < 10


@pytest.mark.parametrize("middle", ["", "<P>", "P", "##", ">x"])
def test_rejects_ambiguous_markers(middle):
    with pytest.raises(ValueError, match="overlap"):
        InfillingConfig(middle=middle)


def test_empty_input_returns_no_rows(spark):
    assert with_infilling(documents(spark, [])).collect() == []
