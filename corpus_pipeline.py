"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_DIR OUT_DIR

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory containing the
`documents`, `labels` and `benchmark` tables. All stages preserve extra columns, regardless of
name, and return an empty DataFrame for empty input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, sha2, size

from cuadre.llm.bpe import encode_documents
from cuadre.llm.decontamination import drop_contaminated
from cuadre.llm.quality import filter_by_quality
from cuadre.llm.queries import WORD_TOKENIZER, train_quality_model
from cuadre.llm.secrets import redact_secrets
from cuadre.llm.simhash import drop_near_duplicates
from cuadre.llm.tables import read_table, get_tokenizer_path
from cuadre.operators.lineage import stage_sequentially
from cuadre.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier. Null text is treated as an empty string."""
    return filter_by_quality(docs, train_quality_model(spark, docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of exact or near duplicates, choosing the smallest id.

    Null and blank texts are treated as duplicates of each other.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text overlaps a benchmark item. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute `n_chars` for rows with non-null text."""
    n_chars = coalesce(length("text").cast("long"), "n_chars")
    return redact_secrets(docs).withColumn("n_chars", n_chars)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, adding or replacing `token_ids`, `n_tokens` and `decoded_sha256`.

    `decoded_sha256` is the SHA-256 digest of the text decoded from the token ids. Null text
    produces no tokens and decodes to an empty string.
    """
    encoded_df = encode_documents(
        docs, get_tokenizer_path(WORD_TOKENIZER), decoded="decoded_sha256"
    )
    n_tokens = size("token_ids").cast("long")
    digest = sha2("decoded_sha256", 256)
    return encoded_df.withColumns({"n_tokens": n_tokens, "decoded_sha256": digest})


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, saving each output as Parquet in the checkpoint directory.

    A stage's input and intermediate tables are deleted from that shared directory as soon as its
    output is written.
    """
    transforms = (partial(stage_fn, spark, sf_dir=sf_dir) for _, stage_fn in STAGES)
    return stage_sequentially(read_table(spark, sf_dir, "documents"), transforms)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus_dir")
    parser.add_argument("out_dir")
    folders = parser.parse_args()
    run(build_session(), folders.corpus_dir).write.parquet(folders.out_dir)
