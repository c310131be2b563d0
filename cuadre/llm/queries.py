"""Queries that run each operator, with production settings, on the full tables of a corpus folder.

The folder contains `documents (doc_id, text, lang, source, n_chars)`, `labels (doc_id, quality)`,
`benchmark (item_id, text)`, `embeddings (vec_id, embedding)` and `pages (page_id, url, html)`.
Large outputs are reported as digests, so that two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    call_function,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    when,
)

from cuadre.llm import quality
from cuadre.llm.best_fit import pack_documents
from cuadre.llm.bpe import encode_and_decode
from cuadre.llm.decontamination import find_contamination
from cuadre.llm.infilling import restore_text, with_infilling
from cuadre.llm.language_model import score_with_corpus_model
from cuadre.llm.lexical_search import rank_documents
from cuadre.llm.licenses import scan_licenses
from cuadre.llm.neighbours import build_index, find_nearest_neighbours
from cuadre.llm.simhash import group_near_duplicates
from cuadre.llm.tables import in_fold, read_table, get_tokenizer_path
from cuadre.llm.token_records import read_token_records, write_token_records
from cuadre.llm.warc import read_records, write_archive
from cuadre.session import make_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest doc_id in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    neighbours = find_nearest_neighbours(
        build_index(vectors), vectors.filter(col("vec_id") % 100 == 0)
    )
    return neighbours.withColumnRenamed("distance", "score")


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Train the quality classifier on `docs` and the corpus labels, holding out a third of ids."""
    labels = read_table(spark, data_dir, "labels")
    return quality.train_classifier(docs, labels.filter(~_is_quality_holdout()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    return quality.with_quality_score(
        docs, train_quality_model(spark, docs, data_dir)
    ).select(
        "doc_id",
        _is_quality_holdout().alias("held_out"),
        "score",
        (col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    return score_with_corpus_model(docs.withColumn("held_out", in_fold(2, 7)))


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive all pages, then look up every URL in the index and return the record metadata."""
    pages = read_table(spark, data_dir, "pages")
    out_dir = out_dir or make_scratch_path(spark, "archive")
    write_archive(pages, out_dir)
    return read_records(pages.select("url"), out_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = encode_and_decode(
        docs, get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), packed=True
    )
    return encoded.select(
        "doc_id",
        _packed_token_count(),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses: `base_labels` by exact phrase, `labels` also by template.

    `score` is 1 if an exact phrase matches, otherwise the highest containment of any matching
    template, or 0 if nothing matches.
    """
    phrases = col("phrases")
    notices = F.filter("notices", lambda notice: ~notice.outdone)

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    max_containment = coalesce(array_max(notices.containment), lit(0.0))
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(phrases).cast("long").alias("n_base"),
        array_min(phrases.word).alias("first_word"),
        array_max(phrases.word).alias("last_word"),
        format_labels(phrases.label).alias("base_labels"),
        format_labels(concat(phrases.label, notices.label)).alias("labels"),
        when(size(phrases) > 0, 1.0).otherwise(max_containment).alias("score"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and benchmark item it quotes; clean documents are omitted."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def stored_token_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token records, read them back and return offsets and checksums."""
    docs = read_table(spark, data_dir, "documents")
    out_dir = out_dir or make_scratch_path(spark, "tokens")
    write_token_records(
        docs, out_dir, get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), END_ID
    )
    return read_token_records(spark, out_dir, packed=True).select(
        "doc_id", "start", _packed_token_count(), crc32("token_ids").alias("ids_crc32")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences and return each piece's checksum and position."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    pieces = pack_documents(docs, tokenizer_path, END_ID, SEQUENCE_TOKENS, packed=True)
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    return rank_documents(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def infilling_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's infilling split and digests of the transformed and restored text."""
    infilled = with_infilling(read_table(spark, data_dir, "documents"))
    return infilled.select("doc_id", "infilled.*").select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        col("prefix_units").alias("prefix_chars"),
        col("middle_units").alias("middle_chars"),
        sha2("output", 256).alias("output_sha256"),
        sha2(restore_text(col("output"), col("form")), 256).alias("restored_sha256"),
    )


def _is_quality_holdout() -> Column:
    return in_fold(1, 3)


def _packed_token_count() -> Column:
    return call_function("div", length("token_ids"), lit(4)).alias("n_tokens")
