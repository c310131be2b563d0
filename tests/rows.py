"""Row builders for synthetic test data.

Each builder accepts the values that tests commonly set and supplies defaults for non-nullable
columns. Amounts, dates and timestamps may be passed as strings or plain numbers.
"""

import hashlib
import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cuadre.sources.schemas import SOURCE_TABLES

GENERIC_PARTNER = "PÚBLICO EN GENERAL"


def order(id, total=116, **columns):
    """Build a closed order `PV<id>` with marketplace ID `M<id>` and buyer reference `R<id>`."""
    return {
        "id": id,
        "name": f"PV{id}",
        "state": "done",
        "channel_order_id": f"M{id}",
        "channel_order_reference": f"R{id}",
        "amount_total": total,
        "invoice_ids": "[]",
        "invoice_count": 0,
        "date_order": "2023-05-01",
        "create_date": "2023-05-01",
    } | columns


def order_line(id, order_id, product_id=7, quantity=1, price=100, **columns):
    """Build a taxed, fully delivered order line."""
    subtotal = Decimal(str(quantity)) * Decimal(str(price))
    return {
        "id": id,
        "order_id": order_id,
        "sequence": 10,
        "name": f"Line {id}",
        "product_id": product_id,
        "product_qty": quantity,
        "product_uom_qty": quantity,
        "qty_delivered": quantity,
        "qty_invoiced": 0,
        "price_unit": price,
        "discount": 0,
        "price_subtotal": round(subtotal, 2),
        "price_total": round(subtotal * Decimal("1.16"), 2),
        "tax_ids": [1],
    } | columns


def product(id, **columns):
    """Build a product with the code `SKU<id>`."""
    return {"id": id, "default_code": f"SKU{id}", "name": f"Product {id}"} | columns


def invoice(id, order_name=None, total=116, **columns):
    """Build a posted invoice for a named customer, with the UUID `uuid-<id>`."""
    return {
        "id": id,
        "name": f"INV/2023/{id:05d}",
        "move_type": "out_invoice",
        "state": "posted",
        "invoice_origin": order_name,
        "partner_id": 50,
        "partner_name": "A Buyer",
        "amount_total": total,
        "amount_untaxed": round(Decimal(str(total)) / Decimal("1.16"), 2),
        "journal_id": 1,
        "invoice_date": "2023-05-02",
        "cfdi_uuid": f"uuid-{id}",
    } | columns


def credit_note(id, order_name=None, total=116, **columns):
    """Build a draft credit note."""
    defaults = {
        "name": "/",
        "move_type": "out_refund",
        "state": "draft",
        "cfdi_uuid": None,
    }
    return invoice(id, order_name, total, **(defaults | columns))


def move_line(id, move_id, quantity=1, price=100, **columns):
    """Build a taxed move line that appears on the printed document."""
    return {
        "id": id,
        "move_id": move_id,
        "on_document": True,
        "sequence": 10,
        "product_id": 7,
        "quantity": quantity,
        "price_unit": price,
        "discount": 0,
        "tax_ids": [1],
        "balance": 0,
        "date": "2023-05-02",
    } | columns


def market_order(order_id, pack_id="None", sku_id="SKU7", **columns):
    """Build a marketplace order that by default is not part of a pack."""
    return {"order_id": order_id, "pack_id": pack_id, "sku_id": sku_id} | columns


def payment(order_id, refunded, shipping=0, time="2023-06-01", **columns):
    """Build a payment whose paid and refunded amounts both default to `refunded`."""
    amounts = {"paid_amt": refunded, "refunded_amt": refunded, "shipping_amt": shipping}
    return (
        {"order_id": order_id, "payment_date_last_modified": time} | amounts | columns
    )


def settlement(order_id, refund_amount, date_text="1/6/2023", **columns):
    """Build a settlement row that refunds `refund_amount`, with a fee of 10."""
    total = 10 - Decimal(str(refund_amount))
    return {
        "order_id": order_id,
        "date_text": date_text,
        "total": total,
        "fees": 10,
    } | columns


def fiscal_doc(uuid, folio=None, issued_at="2023-05-03", **columns):
    """Build a fiscal document in the series of the marketplace that is invoiced per unit."""
    identifiers = {"uuid": uuid, "folio": folio, "series": "PGA"}
    return identifiers | {"issued_at": issued_at, "total": 116} | columns


def shipment(order_name, marketplace_order_id=None, time="2023-05-02", **columns):
    """Build an `order_xref` row for the sales team of the marketplace that is invoiced per unit."""
    return {
        "order_name": order_name,
        "marketplace_order_id": marketplace_order_id,
        "team_name": "Equipo Bodrexa",
        "out_ym": time and int(time[:4] + time[5:7]),
        "out_timestamp_local": time,
    } | columns


def folder_file(path, content=b"<xml/>", modified_at="2023-05-04"):
    """Build a row for a file in the shared folder."""
    return {"path": path, "content": content, "modified_at": modified_at}


def export(name, *lines):
    """Build a JSONL ERP export file. Records are serialized; strings are written verbatim."""
    text = "\n".join(
        line if isinstance(line, str) else json.dumps(line) for line in lines
    )
    return folder_file(f"erp/orders/{name}.jsonl", text.encode())


def change(id, time="10:00:00", **fields):
    """Build a change record for an ERP export."""
    return {"id": id, "write_date": f"2024-03-02 {time}"} | fields


def work_list_rows(list_name, column, *values):
    """Build one work list row per value of `column`. Row numbers are assigned on write."""
    return [{"list_name": list_name, column: value} for value in values]


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write the given tables to `folder`, and create any missing source tables as empty ones."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in SOURCE_TABLES:
        path = folder / f"{table}.parquet"
        if table in tables or not path.exists():
            write_rows(path, table, tables.get(table, []))
    return str(folder)


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the table's declared schema."""
    schema = to_arrow_schema(SOURCE_TABLES[table])
    if table == "work_lists":
        rows = [{"row_no": 10 * index} | row for index, row in enumerate(rows, start=1)]
    typed_rows = [
        {name: _coerce_value(row[name], schema.field(name).type) for name in row}
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(typed_rows, schema), path)


def _coerce_value(value, data_type: pa.DataType):
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value[:10])
    return value


def generate_incompressible_text(seed: int) -> str:
    """Return deterministic pseudo-random text that resists shuffle compression."""
    return hashlib.shake_128(str(seed).encode()).hexdigest(250)
