"""Read and write spreadsheet-style CSV files, preserving cell text exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, regexp_count, to_json
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from cuadre.functions.text import encode_base64

# Quotes are escaped by doubling, and leading and trailing whitespace is part of the value.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession, path: str, schema: StructType, line_breaks: bool | None = True
) -> DataFrame:
    """Read CSV files with a header row using `schema`, and add a `source_file` column.

    Empty cells are null. A header that does not match the schema, or a cell that cannot be parsed
    as its type, fails the job; declare a column as a string to handle bad values row by row.

    `line_breaks` enables multiline quoted cells, so each file is read by a single task. Without
    it, large files are split across tasks. Pass None to detect it with a quick parallel scan.
    """
    if line_breaks is None:
        has_unclosed_quote = regexp_count("value", lit('"')) % 2 == 1
        line_breaks = not spark.read.text(path).filter(has_unclosed_quote).isEmpty()
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST"
    )
    string_columns = [field.name for field in schema if field.dataType == StringType()]
    return (
        reader.csv(path, multiLine=line_breaks)
        .withColumn("source_file", col("_metadata.file_path"))
        .withColumns({name: nullif(col(name), lit("")) for name in string_columns})
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the first file's header."""
    return spark.read.options(**_CSV_OPTIONS).csv(path, multiLine=True).columns


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV to a new directory, encoding arrays and structs as JSON and binary as Base64."""
    encoders = {ArrayType: to_json, StructType: to_json, BinaryType: encode_base64}
    encoded_columns = {
        field.name: encoders[type(field.dataType)](field.name)
        for field in df.schema
        if type(field.dataType) in encoders
    }
    df.withColumns(encoded_columns).write.options(**_CSV_OPTIONS).csv(path)
