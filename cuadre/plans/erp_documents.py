"""Rebuild the document and line tables from the ERP's per-entity exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cuadre.operators.changes import conform_to_schema
from cuadre.operators.joins import union_all
from cuadre.plans.loading import open_target
from cuadre.sources.erp_entities import ENTITIES, nest_under_moves, read_entity
from cuadre.sources.output import Replace
from cuadre.sources.schemas import DATE, ID, IDS, MONEY, TEXT, make_struct

DOCUMENT_QUARANTINE = "erp_document_quarantine"

_LOAD_REPORT_SCHEMA = make_struct(
    entity=TEXT,
    id=ID,
    parent_id=ID,
    name=TEXT,
    state=TEXT,
    tax_ids=IDS,
    ref_id=ID,
    ref_name=TEXT,
    amount=MONEY,
    date=DATE,
)
# Maps each entity's columns to the common column names of the load report.
_REPORT_COLUMN_MAPPING = {
    "move": {
        "partner_id": "ref_id",
        "partner_name": "ref_name",
        "amount_total": "amount",
        "invoice_date": "date",
    },
    "move_line": {"move_id": "parent_id", "balance": "amount"},
    "order_line": {
        "order_id": "parent_id",
        "product_id": "ref_id",
        "product_name": "ref_name",
        "price_total": "amount",
    },
    "attachment": {"move_id": "parent_id"},
    "edi_record": {
        "move_id": "parent_id",
        "edi_format_id": "ref_id",
        "edi_format_name": "ref_name",
    },
}


def load_erp_documents(
    spark: SparkSession,
    export_dir: str,
    out_dir: str | None = None,
    books_dir: str | None = None,
) -> DataFrame:
    """Rebuild `moves`, `move_lines` and `order_lines` from the ERP's JSON-lines exports.

    `export_dir` contains a file `<entity>.jsonl` or a folder `<entity>` for each of `move`,
    `move_line`, `order_line`, `attachment` and `edi_record`. The exports are full snapshots, so
    they overwrite the tables and reloading is idempotent. Records are not deduplicated. If
    `books_dir` is set, the output folder inherits all other tables from those books.

    Attachments and e-invoice records are nested under their moves. They are also stored flat, in
    `move_attachments` and `move_edi_records`, which retain orphaned records. Malformed lines go
    to `erp_document_quarantine`. Returns the main fields of every record as written.
    """
    target, output = open_target(spark, books_dir, out_dir)
    records, quarantine_dfs = {}, []
    for name, entity in ENTITIES.items():
        parsed = read_entity(spark, f"{export_dir}/{{{name},{name}.jsonl}}", entity)
        records[name] = parsed.filter(col("problem").isNull())
        malformed = parsed.filter(col("problem").isNotNull()).withColumn(
            "entity", lit(name)
        )
        quarantine_dfs.append(
            malformed.select("entity", "place.file", "problem", "raw")
        )
        if entity.nested_as:
            records["move"] = nest_under_moves(records["move"], records[name], entity)
    writes = {
        e.table: Replace(conform_to_schema(records[name], e.schema))
        for name, e in ENTITIES.items()
    }
    target.commit(writes | {DOCUMENT_QUARANTINE: Replace(union_all(quarantine_dfs))})

    def build_entity_report(name: str) -> DataFrame:
        stored = output.read(ENTITIES[name].table).withColumnsRenamed(
            _REPORT_COLUMN_MAPPING[name]
        )
        return conform_to_schema(
            stored.withColumn("entity", lit(name)), _LOAD_REPORT_SCHEMA
        )

    return union_all(map(build_entity_report, ENTITIES))
