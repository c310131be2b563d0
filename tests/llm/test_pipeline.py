"""End-to-end pipeline tests on a sample with injected test cases and on an empty corpus."""

from hashlib import sha256

from pyspark.sql.functions import col
from tokenizers import Tokenizer

import corpus_pipeline
from cuadre.llm.queries import WORD_TOKENIZER
from cuadre.llm.tables import read_table, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.metering import list_staged_tables


def build_corpus(spark, make_corpus, sample_dir, docs):
    other_tables = {
        name: read_table(spark, sample_dir, name) for name in ("labels", "benchmark")
    }
    return make_corpus(documents=docs, **other_tables)


def test_applies_every_stage(spark, make_corpus, small_sample_dir):
    benchmark_text = read_table(spark, small_sample_dir, "benchmark").first().text
    # The low-quality text and the password are synthetic test data.
    injected_docs = {
        1000: generate_text(1, 200),
        1001: generate_text(2, 200).replace(" ", "### "),
        1002: generate_text(1, 200).replace(" ", "  "),
        1003: f"{generate_text(3, 100)} {benchmark_text} {generate_text(4, 100)}",
        1004: f"{generate_text(5, 200)} password = Xk29-vLq8-Pw31",
    }
    docs = documents(
        spark, [*injected_docs.items(), (1000, injected_docs[1000]), *EDGE_CASE_ROWS]
    )
    docs = with_conflicting_columns(
        read_table(spark, small_sample_dir, "documents").union(docs)
    )
    result = corpus_pipeline.run(
        spark, build_corpus(spark, make_corpus, small_sample_dir, docs)
    )

    assert result.columns == docs.columns
    rows = result.filter(col("score") == "score").collect()
    assert 130 < len(rows) < 200 and len({row.text for row in rows}) == len(rows)
    retained_docs = sorted(
        (row.doc_id, row.text) for row in rows if row.doc_id in injected_docs
    )
    assert retained_docs == [
        (1000, injected_docs[1000]),
        (1004, f"{generate_text(5, 200)} password = [SECRET]"),
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    for row in rows:
        assert (
            row.token_ids
            == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.n_tokens == len(row.token_ids)
        assert row.text is None or row.n_chars == len(row.text)


def test_tokenize_stage_encodes_and_decodes_like_reference_tokenizer(
    spark, small_sample_dir
):
    rows = corpus_pipeline.tokenize(
        spark, documents(spark, EDGE_CASE_ROWS), small_sample_dir
    ).collect()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert (row.token_ids, row.decoded_sha256) == (
            ids,
            sha256(decoded.encode()).hexdigest(),
        )


def test_only_final_output_remains_in_staging_directory(spark, small_sample_dir):
    tables_before = list_staged_tables(spark)
    result = corpus_pipeline.run(spark, small_sample_dir)
    (output_table,) = list_staged_tables(spark) - tables_before
    assert (
        all(output_table in path for path in result.inputFiles()) and result.count() > 0
    )


def test_empty_corpus_returns_no_rows(spark, make_corpus, small_sample_dir):
    corpus = build_corpus(spark, make_corpus, small_sample_dir, documents(spark, []))
    assert corpus_pipeline.run(spark, corpus).collect() == []
