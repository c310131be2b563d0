"""Fuzzy join for strings at edit distance 1, without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    left,
    levenshtein,
    lit,
    right,
    sequence,
    shiftright,
    substr,
    xxhash64,
)

from cuadre.operators.joins import semi_join


def find_one_edit_pairs(query_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return all pairs of a query and a reference string at Levenshtein distance 1.

    Each input is a single column of distinct strings, and the result has both columns. Two
    different strings are one edit apart exactly when they share a pattern: the string with a
    wildcard at one position. A string of n characters has about 2n patterns, and only true matches
    share one, so the cost of the join is proportional to the size of its result.
    """
    (query_col,), (reference_col,) = query_df.columns, reference_df.columns
    candidates = _prefilter_by_half_hash(reference_df, query_df)
    return (
        _wildcard_patterns(query_df)
        .join(_wildcard_patterns(candidates), "pattern")
        .filter(levenshtein(query_col, reference_col, 1) == 1)
        .select(query_col, reference_col)
        .distinct()
    )


def _prefilter_by_half_hash(reference_df: DataFrame, query_df: DataFrame) -> DataFrame:
    """Keep the reference strings whose first or second half matches a query string.

    A single edit always leaves one half intact. Reference strings far outnumber query strings, and
    this filter needs two join keys for each instead of 2n.
    """
    (query_col,), (reference_col,) = query_df.columns, reference_df.columns
    length = F.length(query_col)
    query_keys = query_df.withColumn(
        "length", explode(sequence(length - 1, length + 1))
    ).select(explode(_hash_halves(query_col, col("length"))).alias("half"))
    keyed_df = reference_df.withColumn(
        "half", explode(_hash_halves(reference_col, F.length(reference_col)))
    )
    return semi_join(keyed_df, query_keys, "half").select(reference_col).distinct()


def _hash_halves(text_col: str, length: Column) -> Column:
    """Hash the prefix and suffix of `text_col`, sized as the halves of a string of `length`."""
    prefix_length = shiftright(length, 1)
    return array(
        xxhash64(lit("head"), length, left(text_col, prefix_length)),
        xxhash64(lit("tail"), length, right(text_col, length - prefix_length)),
    )


def _wildcard_patterns(df: DataFrame) -> DataFrame:
    """Explode each string into one hashed wildcard pattern per character and insertion point."""
    (text_col,) = df.columns
    pos = col("place")
    prefix = left(text_col, pos)
    insert_suffix = substr(text_col, pos + 1)
    replace_suffix = substr(text_col, pos + 2)
    patterns = array(
        xxhash64(pos, prefix, insert_suffix), xxhash64(pos, prefix, replace_suffix)
    )
    return df.withColumn("place", explode(sequence(lit(0), F.length(text_col)))).select(
        text_col, explode(array_distinct(patterns)).alias("pattern")
    )
