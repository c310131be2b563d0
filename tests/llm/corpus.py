"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
_SYLLABLES = [
    "an",
    "ber",
    "ción",
    "de",
    "eau",
    "für",
    "ing",
    "lo",
    "mi",
    "ñu",
    "que",
    "st",
    "th",
]
_COMMON_WORDS = ["the", "the", "of", "and", "to"]

# Names that the operators use for output and internal columns.
CONFLICTING_COLUMN_NAMES = (
    "row doc count score fingerprint words start size key content payload owner secrets found"
    " token_ids n_tokens decoded decoded_sha256 label length shard"
).split()
# Names that require quoting.
CONFLICTING_COLUMN_NAMES += ["meta.url", "two words", "back`tick"]

# Text fragments whose tokenization depends on the adjacent text.
EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x85",
    "\x1c",
    "\u0301",
    "'s",
    "'",
    "é",
]
EDGE_CASE_FRAGMENTS += [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "a",
    "aa",
    "the",
    "Σ",
    "İ",
]
EDGE_CASE_FRAGMENTS += [
    "!",
    "!!",
    "...",
    "-",
    "12",
    "🙂",
    "漢",
    "ing",
    "“",
    "à",
    "ha",
    "o",
    ",",
    "_",
    "=\u0338",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate text from common and synthetic words, with no long overlap between seeds."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        )
        for _ in range(num_words)
    )


# Nulls, empty strings, all kinds of whitespace, duplicate rows and ids, and very long text.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\v\f\r "),
    (903, "One"),
    (904, "  TWO\n\nWords  "),
    (905, "ÉCOLE İstanbul ΟΔΟΣ é a b c   d x\x1cy\x00z 漢字 🙂 it's 12,5%"),
    (906, "the same row twice"),
    (906, "the same row twice"),
    (907, "one id with a text"),
    (907, "and with quite another"),
    (None, "a text that lacks its id"),
    (None, None),
    (-908, generate_text(908, 70_000)),
    (909, "z" * 30_000),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition documents DataFrame from `(doc_id, text[, source])` tuples."""
    records = [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, _DOCUMENTS_SCHEMA)
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in `CONFLICTING_COLUMN_NAMES`."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def ascii_lower(text: str | None) -> str:
    """Lowercase only A-Z, treating null as an empty string."""
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    """Lowercase the text and split it on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def read_sample_texts(spark: SparkSession, data_dir: str) -> list[tuple[int, str]]:
    """Return `(doc_id, text)` for each document in a sample dataset."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return [tuple(row) for row in docs.select("doc_id", "text").collect()]
