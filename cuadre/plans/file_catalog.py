"""An incremental catalog of the shared folder's fiscal XML, to avoid rereading unchanged files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null, lit, sha2, struct, when

from cuadre.operators.lineage import stage
from cuadre.settings import DEFAULT_SETTINGS, Settings
from cuadre.sources.books import Books
from cuadre.sources.fiscal_xml import with_file_status, with_xml_fields
from cuadre.sources.output import Replace
from cuadre.sources.schemas import MONEY, TEXT, TIME, make_struct
from cuadre.sources.shared_folder import SharedFolder, shared_folder, filter_xml_files

FISCAL_FILE_CATALOG = "fiscal_file_catalog"

# File metadata cached from the last time the file was read.
_FILE_STATE_SCHEMA = make_struct(
    modified_at=TIME, sha256=TEXT, xml_uuid=TEXT, xml_total=MONEY
)


def catalog_fiscal_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the `fiscal_file_check` validation incrementally, reading only new or modified files.

    Schedule it with the same `out_dir`. Every file is validated against the current registry using
    its cached metadata. `change` compares each file with the previous run:

    - `new`: it was not in the previous listing;
    - `unchanged`: it has the same modification time, and was not read;
    - `touched`: it has a different modification time but the same content;
    - `altered`: its content changed, which should never happen to an issued document;
    - `vanished`: it is missing. Its entry is kept with a null status, and compared if it reappears.

    A file that is overwritten without changing its modification time is not detected.
    """
    books = Books(spark, data_dir, out_dir)
    folder = shared_folder(books, settings)
    paths = stage(_join_previous_catalog(filter_xml_files(folder.listing), books))
    is_missing = col("is_listed").isNull()
    is_unchanged = col("was_listed") & equal_null("modified_at", "seen.modified_at")
    cached_entries = paths.filter(is_missing | is_unchanged).select(
        "path",
        "uuid",
        "seen.*",
        when(is_missing, "vanished").otherwise("unchanged").alias("change"),
    )
    entries = stage(
        cached_entries.unionByName(
            _read_file_entries(paths.filter(~is_missing & ~is_unchanged), folder)
        )
    )
    status = when(col("change") != "vanished", col("status")).alias("status")
    catalog = with_file_status(entries, books["fiscal_docs"]).select(
        *entries.columns, status
    )
    books.commit({FISCAL_FILE_CATALOG: Replace(catalog)})
    return books[FISCAL_FILE_CATALOG]


def _join_previous_catalog(listing: DataFrame, books: Books) -> DataFrame:
    """Full outer join the listing to the previous catalog, with the cached metadata in `seen`."""
    current = listing.withColumn("is_listed", lit(True))
    if FISCAL_FILE_CATALOG not in books:
        return current.withColumns(
            {"seen": lit(None).cast(_FILE_STATE_SCHEMA), "was_listed": lit(False)}
        )
    previous = books[FISCAL_FILE_CATALOG].select(
        "path",
        "uuid",
        struct(*_FILE_STATE_SCHEMA.names).alias("seen"),
        (col("change") != "vanished").alias("was_listed"),
    )
    return current.join(previous, ["path", "uuid"], "full").fillna(
        False, ["was_listed"]
    )


def _read_file_entries(paths: DataFrame, folder: SharedFolder) -> DataFrame:
    """Read the given files and build their catalog entries from the content."""
    files = with_xml_fields(folder.fetch(paths)).withColumn(
        "sha256", sha2("content", 256)
    )
    change_type = (
        when(col("sha256") != col("seen.sha256"), "altered")
        .when(col("was_listed"), "touched")
        .otherwise("new")
    )
    return files.select(
        "path", "uuid", *_FILE_STATE_SCHEMA.names, change_type.alias("change")
    )
