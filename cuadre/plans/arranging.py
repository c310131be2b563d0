"""Bucket the ERP tables once, so later jobs can join headers to lines without a shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from cuadre.operators.joins import union_all
from cuadre.operators.lineage import stage
from cuadre.sources.books import Books, skew_table_name
from cuadre.sources.buckets import BucketSpec
from cuadre.sources.output import Replace
from cuadre.sources.schemas import ERP_TABLES, LINE_TABLES_BY_HEADER

# A header is skewed if it has more lines than this, or more than 1% of the line table's rows.
_LARGE_DOCUMENT_LINES = 100_000


def arrange_books(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write orders, moves and their lines as sorted tables bucketed by header id.

    Each table is shuffled once. Pass `out_dir` to later jobs as their `data_dir`, and their joins
    and aggregations by order or document will not shuffle the lines. A skewed header would turn its
    bucket into a straggler task, so its lines are stored separately and spread across many files.

    `buckets` defaults to the session's shuffle partitions. Rerunning with the same `out_dir` writes
    nothing. Returns the counts of bucketed rows, skewed headers and skewed rows per line table.
    """
    books = Books(spark, data_dir, out_dir)
    num_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if not all(map(books.output.is_bucketed, ERP_TABLES)):
        writes = {}
        for header_table, (line_table, join_key) in LINE_TABLES_BY_HEADER.items():
            lines = books[line_table]
            skew_threshold = min(_LARGE_DOCUMENT_LINES, lines.count() // 100)
            skewed_keys = stage(
                lines.groupBy(join_key).count().filter(col("count") > skew_threshold)
            )
            regular_lines, skewed_lines = (
                lines.join(skewed_keys, join_key, how).select(lines.columns)
                for how in ("anti", "semi")
            )
            writes[header_table] = Replace(
                books[header_table], buckets=BucketSpec("id", num_buckets)
            )
            writes[line_table] = Replace(
                regular_lines, buckets=BucketSpec(join_key, num_buckets)
            )
            writes[skew_table_name(line_table)] = Replace(
                skewed_lines.repartition(num_buckets, "id")
            )
        books.commit(writes)

    def summarize_table(table: str, join_key: str) -> DataFrame:
        skewed = books.output.read(skew_table_name(table)).select(
            col(join_key).alias("giant")
        )
        return union_all(
            [skewed, books.output.read(table).selectExpr("id AS bucketed")]
        ).agg(
            lit(table).alias("table_name"),
            count("bucketed").alias("bucketed_rows"),
            count_distinct("giant").alias("giants"),
            count("giant").alias("giant_rows"),
        )

    return union_all(
        summarize_table(*line_spec) for line_spec in LINE_TABLES_BY_HEADER.values()
    )
