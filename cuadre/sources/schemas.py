"""Schemas of the source tables and of the tables that jobs add to the books."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
ID = LongType()
INT = IntegerType()
IDS = ArrayType(ID)
MONEY = DecimalType(18, 2)
QUANTITY = DecimalType(18, 4)
PERCENT = DecimalType(5, 2)
TIME = TimestampNTZType()
DATE = DateType()


def make_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


SALE_ORDERS_SCHEMA = make_struct(
    id=ID,
    name=TEXT,
    state=TEXT,
    channel=TEXT,
    team_id=ID,
    team_name=TEXT,
    channel_order_id=TEXT,
    channel_order_reference=TEXT,
    pack_id=TEXT,
    amount_total=MONEY,
    invoice_ids=TEXT,
    invoice_count=INT,
    partner_id=ID,
    partner_name=TEXT,
    date_order=TIME,
    create_date=TIME,
    note=TEXT,
    reference=TEXT,
    transaction_ids=IDS,
    currency_id=ID,
    medium_id=ID,
    source_id=ID,
    user_id=ID,
    partner_shipping_id=ID,
    fiscal_position_id=ID,
    payment_term_id=ID,
    pickings=ArrayType(make_struct(id=ID, name=TEXT, state=TEXT)),
)

ORDER_LINES_SCHEMA = make_struct(
    id=ID,
    order_id=ID,
    order_name=TEXT,
    sequence=INT,
    name=TEXT,
    display_type=TEXT,
    product_id=ID,
    product_name=TEXT,
    product_uom=ID,
    product_qty=QUANTITY,
    product_uom_qty=QUANTITY,
    qty_delivered=QUANTITY,
    qty_invoiced=QUANTITY,
    price_unit=MONEY,
    discount=PERCENT,
    price_subtotal=MONEY,
    price_total=MONEY,
    tax_ids=IDS,
    analytic_tag_ids=IDS,
)

PRODUCTS_SCHEMA = make_struct(id=ID, default_code=TEXT, name=TEXT, category=TEXT)

MOVES_SCHEMA = make_struct(
    id=ID,
    name=TEXT,
    move_type=TEXT,
    state=TEXT,
    invoice_origin=TEXT,
    partner_id=ID,
    partner_name=TEXT,
    amount_total=MONEY,
    amount_untaxed=MONEY,
    journal_id=ID,
    team_id=ID,
    team_name=TEXT,
    invoice_date=DATE,
    invoice_payment_term_id=ID,
    edi_state=TEXT,
    narration=TEXT,
    ref=TEXT,
    payment_reference=TEXT,
    reversed_entry_id=ID,
    cfdi_uuid=TEXT,
    usage=TEXT,
    origin=TEXT,
    payment_method_id=ID,
    attachments=ArrayType(make_struct(id=ID, name=TEXT, res_model=TEXT)),
    edi_records=ArrayType(
        make_struct(
            id=ID, edi_format_id=ID, edi_format_name=TEXT, attachment_id=ID, state=TEXT
        )
    ),
)

MOVE_LINES_SCHEMA = make_struct(
    id=ID,
    move_id=ID,
    on_document=BooleanType(),
    sequence=INT,
    display_type=TEXT,
    name=TEXT,
    product_id=ID,
    product_uom_id=ID,
    quantity=QUANTITY,
    price_unit=MONEY,
    discount=PERCENT,
    tax_ids=IDS,
    analytic_tag_ids=IDS,
    sale_line_ids=IDS,
    account_name=TEXT,
    balance=MONEY,
    date=DATE,
    date_maturity=DATE,
)

MARKET_ORDERS_SCHEMA = make_struct(
    order_id=TEXT, pack_id=TEXT, sku_id=TEXT, sku_unit_price=MONEY
)

PAYMENTS_SCHEMA = make_struct(
    order_id=TEXT,
    payment_date_last_modified=TIME,
    paid_amt=MONEY,
    refunded_amt=MONEY,
    shipping_amt=MONEY,
    status_detail=TEXT,
    pay_status=TEXT,
)

SETTLEMENTS_SCHEMA = make_struct(order_id=TEXT, date_text=TEXT, total=MONEY, fees=MONEY)

FISCAL_DOCS_SCHEMA = make_struct(
    uuid=TEXT, folio=TEXT, series=TEXT, issued_at=TIME, total=MONEY, subtotal=MONEY
)

ORDER_XREF_SCHEMA = make_struct(
    order_name=TEXT,
    marketplace_order_id=TEXT,
    team_name=TEXT,
    out_ym=INT,
    out_timestamp_local=TIME,
)

FOLDER_FILES_SCHEMA = make_struct(path=TEXT, modified_at=TIME, content=BinaryType())

WORK_LISTS_SCHEMA = make_struct(
    row_no=ID,
    list_name=TEXT,
    so_name=TEXT,
    marketplace_order_id=TEXT,
    folio=TEXT,
    move_id=ID,
    picking_id=ID,
    new_date=DATE,
)

SOURCE_TABLES = {
    "sale_orders": SALE_ORDERS_SCHEMA,
    "order_lines": ORDER_LINES_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "moves": MOVES_SCHEMA,
    "move_lines": MOVE_LINES_SCHEMA,
    "market_orders": MARKET_ORDERS_SCHEMA,
    "payments": PAYMENTS_SCHEMA,
    "settlements": SETTLEMENTS_SCHEMA,
    "fiscal_docs": FISCAL_DOCS_SCHEMA,
    "order_xref": ORDER_XREF_SCHEMA,
    "folder_files": FOLDER_FILES_SCHEMA,
    "work_lists": WORK_LISTS_SCHEMA,
}

# Tables that mirror ERP records, keyed by `id`. The others are feeds, lists and files.
ERP_TABLES = ("sale_orders", "order_lines", "moves", "move_lines")
# Maps each header table to its line table and that table's foreign key to the header.
LINE_TABLES_BY_HEADER = {
    "sale_orders": ("order_lines", "order_id"),
    "moves": ("move_lines", "move_id"),
}

# The header of a new document: the `moves` columns plus the additional fields the ERP requires.
DOCUMENTS_SCHEMA = make_struct(
    **{field.name: field.dataType for field in MOVES_SCHEMA},
    currency_id=ID,
    medium_id=ID,
    source_id=ID,
    user_id=ID,
    partner_shipping_id=ID,
    fiscal_position_id=ID,
    transaction_ids=IDS,
    partner_bank_id=ID,
    company_id=ID,
)


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def find_schema_mismatches(
    table: str, actual: StructType, expected: StructType
) -> list[str]:
    """Return one message per missing or wrongly typed column. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = []
    for field in expected:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            mismatches.append(
                f"{table} lacks the column {field.name} ({expected_type})"
            )
        elif actual_types[field.name] != expected_type:
            mismatches.append(
                f"{table}.{field.name} is {actual_types[field.name]}, expected {expected_type}"
            )
    return mismatches
