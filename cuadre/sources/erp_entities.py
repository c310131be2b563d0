"""Read the ERP's full exports of documents and lines: one set of JSON Lines files per entity.

The ERP writes `false` for an unset field, and `[id, label]` for some references. Each export's
fields are derived from the declared schema of its target table.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    forall,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from cuadre.operators.lineage import stage
from cuadre.operators.ranking import collect_ordered_list
from cuadre.sources import schemas
from cuadre.sources.json_lines import (
    NUMBER_TYPE_PATTERN,
    json_integer,
    json_text,
    json_value,
    with_json,
)
from cuadre.sources.typed_lines import parse_well_typed_lines


@dataclass(frozen=True)
class Entity:
    """An exported record type, with its target table and schema."""

    table: str
    schema: StructType
    # Maps each field exported as `[id, label]` to the column that stores the label.
    labels: dict[str, str] = field(default_factory=dict)
    # The array column of `moves` that these records are nested in, joined by `move_id`.
    nested_as: str | None = None

    @property
    def key(self) -> str:
        """The required key field: `move_id` for nested records, otherwise `id`."""
        return "move_id" if self.nested_as else "id"


def _make_move_child_entity(name: str, **labels: str) -> Entity:
    element_type = schemas.MOVES_SCHEMA[name].dataType.elementType
    schema = StructType([StructField("move_id", schemas.ID), *element_type])
    return Entity(f"move_{name}", schema, labels, nested_as=name)


ENTITIES = {
    "move": Entity(
        "moves",
        schemas.MOVES_SCHEMA,
        {"partner_id": "partner_name", "team_id": "team_name"},
    ),
    "move_line": Entity("move_lines", schemas.MOVE_LINES_SCHEMA),
    "order_line": Entity(
        "order_lines",
        schemas.ORDER_LINES_SCHEMA,
        {"order_id": "order_name", "product_id": "product_name"},
    ),
    "attachment": _make_move_child_entity("attachments"),
    "edi_record": _make_move_child_entity(
        "edi_records", edi_format_id="edi_format_name"
    ),
}
_NESTED_COLUMNS = {entity.nested_as for entity in ENTITIES.values() if entity.nested_as}


def get_exported_fields(entity: Entity) -> list[StructField]:
    """Return the entity's schema fields, excluding labels and separately exported arrays."""
    return [
        f
        for f in entity.schema
        if f.name not in {*entity.labels.values(), *_NESTED_COLUMNS}
    ]


def read_entity(spark: SparkSession, path: str, entity: Entity) -> DataFrame:
    """Return one row per non-empty line, with typed columns and its file position in `place`.

    `problem` is null for a valid line. Otherwise it is `not_an_object`, `no_key` or
    `bad_<field>`, and `raw` holds the original line. Large files are split across tasks.

    Checking a variant's type costs far more than reading its value, so a single regex validates
    the types of a whole line, and only non-matching lines fall back to per-field validation.
    The result is materialized.
    """
    position = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
    )
    lines = spark.read.text(path).select(
        col("value").alias("raw"), position.alias("place")
    )
    non_empty_df = lines.filter(col("raw") != "")
    parsed_df = stage(
        parse_well_typed_lines(
            non_empty_df, get_exported_fields(entity), entity.labels, entity.key
        )
    )
    valid_df = parsed_df.filter(col("raw").isNull()).withColumn(
        "problem", lit(None).cast("string")
    )
    unparsed_df = parsed_df.filter(col("raw").isNotNull()).select("raw", "place")
    if unparsed_df.isEmpty():
        return valid_df
    return valid_df.unionByName(stage(_parse_lines_as_variant(unparsed_df, entity)))


def _parse_lines_as_variant(lines: DataFrame, entity: Entity) -> DataFrame:
    """Parse and validate each line field by field, setting `problem` on malformed lines."""
    fields = get_exported_fields(entity)
    variant_schema = schemas.make_struct(**{f.name: VariantType() for f in fields})
    parsed_df = with_json(lines, variant_schema.simpleString())

    typed_columns, checks = {}, []
    for name, data_type in ((f.name, f.dataType) for f in fields):
        value, has_valid_type = col(f"json.{name}"), col(name).isNotNull()
        if label_column := entity.labels.get(name):
            key, label, extra = (
                try_variant_get(value, f"$[{i}]", "variant") for i in range(3)
            )
            typed_columns |= {name: json_integer(key), label_column: json_text(label)}
            has_valid_type &= (
                col(label_column).isNotNull() | _is_unset(label)
            ) & extra.isNull()
        else:
            typed_columns[name] = _cast_variant(value, data_type)
        checks.append(when(~(has_valid_type | _is_unset(value)), f"bad_{name}"))
    error_code = coalesce(
        when(col("json").isNull() | ~is_valid_utf8("raw"), "not_an_object"),
        when(col(entity.key).isNull(), "no_key"),
        *checks,
    )
    raw = when(col("problem").isNotNull(), make_valid_utf8("raw"))
    return (
        parsed_df.withColumns(typed_columns)
        .withColumn("problem", error_code)
        .select(*typed_columns, "place", "problem", raw.alias("raw"))
    )


def nest_under_moves(moves: DataFrame, records: DataFrame, entity: Entity) -> DataFrame:
    """Add each move's child records as an array column in file order, empty if it has none."""
    element = struct(*(name for name in entity.schema.names if name != "move_id"))
    children_df = records.groupBy(col("move_id").alias("id")).agg(
        collect_ordered_list(element, ["place"]).alias(entity.nested_as)
    )
    nested_df = moves.join(children_df, "id", "left")
    return nested_df.withColumn(entity.nested_as, coalesce(entity.nested_as, array()))


def _is_unset(value: Column) -> Column:
    return value.isNull() | to_json(value).isin("null", "false", '""')


def _cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a variant to `data_type`, returning null if it is unset or has a different type."""
    match data_type:
        case StringType():
            return json_text(value)
        case BooleanType():
            return json_value(value, "BOOLEAN", "boolean")
        case LongType() | IntegerType():
            return json_value(value, "BIGINT", data_type.simpleString())
        case DecimalType():
            return json_value(value, NUMBER_TYPE_PATTERN, data_type.simpleString())
        case DateType():
            return regexp_extract(json_text(value), r"^\d{4}-\d\d-\d\d\z", 0).try_cast(
                "date"
            )
        case schemas.IDS:
            items = try_variant_get(value, "$", "array<variant>")
            all_valid = forall(
                items, lambda item: json_integer(item).isNotNull() | _is_unset(item)
            )
            return when(all_valid, transform(items, json_integer))
    raise TypeError(f"exports hold no values of the type {data_type.simpleString()}")
