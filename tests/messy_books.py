"""Generate small, random accounting datasets with deliberate data quality issues.

Keys and amounts are sampled from small pools, so duplicates, ties, nulls, dangling foreign keys and
amounts exactly on a tolerance boundary all occur far more often than they would in production data.
"""

import random
from decimal import Decimal
from pathlib import Path

from tests import rows

NUM_ORDERS = 400

_TIMES = (
    "2022-12-31 23:59:59.999999",
    "2023-01-01 00:00:00",
    "2023-03-12 02:30:00",
    "2023-03-19 02:30:00",
    "2023-09-15 08:00:00.5",
    "2023-11-05 01:30:00",
    "2023-12-02 12:00:00",
    "2024-01-01 00:00:00",
    "2024-01-31 23:59:59.999999",
    "2024-02-01 00:00:00",
)
_VALID_DATES = ("1/1/2023", "05/06/2023", "3/09/2023", "31/1/2024")
_EDGE_CASE_DATES = (
    "1/2/2024",
    "31/02/2023",
    "2023-06-05",
    " 5/6/2023",
    "5/6/2023\n",
    "5/6/23",
    "",
)
_QUANTITIES = (1, 1, 1, 2, 2, 2, 3, 4, 21, 0, -1, "0.4", "0.5", "1.5", "2.5", "0.3333")
_PRICES = (100, 100, 100, 50, 50, 25, 0, "0.05", "33.33", "-10")
_AMOUNT_OFFSETS = (0, 0, 0, 0, 0, 0, 1, -1, "0.99", "-0.01", "1.01")
_PARTNERS = (
    rows.GENERIC_PARTNER,
    "Público en General",
    "PUBLICO EN GENERAL",
    "A Buyer",
    None,
)
_ACCOUNTS = (
    "401.01.01 Sales",
    "107.05.01 Transit",
    "501-001-001",
    "107.05.011 Other",
    "",
    None,
)
_LIST_NAMES_BY_COLUMN = {
    "so_name": ("global_invoice", "sync_delivered", "refund_deny", "link"),
    "move_id": ("repair_edi", "redate", "payment_term", "post", "real_date", "link"),
    "new_date": ("real_date",),
    "picking_id": ("validate_picking",),
    "folio": ("reinvoice", "folio_bridge"),
    "marketplace_order_id": ("folio_bridge",),
}


def write_messy_books(folder: Path, seed: int) -> str:
    """Write all source tables to `folder`. The rows are deterministic for a given seed."""
    gen = _RandomRowGenerator(seed)
    lines = [gen.order_line(id) for id in gen.sample(range(1, 5000), 2 * NUM_ORDERS)]
    orders = [gen.order(id, lines) for id in range(1, NUM_ORDERS + 1)]
    moves = [move for order in orders for move in gen.moves_of(order)]
    refunds = [
        (order, *gen.refund(order, lines))
        for order in gen.choices(orders, k=NUM_ORDERS)
    ]
    payment_refunds = refunds[::2]
    settlement_refunds = refunds[1::2]
    return rows.write_tables(
        folder,
        sale_orders=orders,
        order_lines=lines,
        products=[gen.product(id) for id in range(1, 8)],
        moves=moves,
        move_lines=[gen.move_line(id) for id in range(1, 4 * NUM_ORDERS)],
        payments=gen.repeated(
            [gen.payment(order, amount) for order, amount, _ in payment_refunds]
        ),
        market_orders=gen.repeated(
            [gen.market_order(o, sku) for o, _, sku in payment_refunds[5:]]
        ),
        settlements=gen.repeated(
            [gen.settlement(o, amount) for o, amount, _ in settlement_refunds]
        ),
        fiscal_docs=gen.repeated([gen.fiscal_doc() for _ in range(2 * NUM_ORDERS)]),
        order_xref=gen.repeated([gen.shipment() for _ in range(NUM_ORDERS)]),
        folder_files=[gen.xml(n) for n in range(2 * NUM_ORDERS)]
        + [gen.export(n) for n in range(6)],
        work_lists=gen.repeated([gen.list_row() for _ in range(4 * NUM_ORDERS)]),
    )


class _RandomRowGenerator(random.Random):
    def one(self, *values):
        return self.choice(values)

    def mostly(self, default, *edge_cases):
        return default if self.random() < 0.88 else self.choice(edge_cases or [None])

    def some(self, factory):
        return self.mostly([factory() for _ in range(self.randrange(4))])

    def repeated(self, table):
        return table + self.choices(table, k=len(table) // 12)

    def order_id(self):
        return self.randrange(1, NUM_ORDERS + 20)

    def move_id(self):
        return self.order_id() * 3 + self.one(0, 0, 1, 2)

    def order_name(self):
        return self.mostly("PV{}", "pv{}", " PV{}").format(self.order_id())

    def folio(self):
        return self.mostly(f"R{self.order_id()}", None, "", "R", "R1 ", "r12", "R0012")

    def uuid(self):
        return self.one("uuid-{}", "UUID-{}").format(self.move_id())

    def product(self, id):
        code = {5: None, 6: "SKU2"}.get(id, f"SKU{id}")
        return rows.product(
            id, default_code=code, category=self.one("Lamps", "Chairs", None)
        )

    def order_line(self, id):
        quantity = self.one(*_QUANTITIES)
        return rows.order_line(
            id,
            self.order_id(),
            self.mostly(self.randrange(1, 9)),
            quantity,
            self.one(*_PRICES),
            sequence=self.one(10, 10, 5),
            qty_delivered=self.one(quantity, quantity, 0, self.one(*_QUANTITIES)),
            product_uom_qty=self.mostly(quantity, *_QUANTITIES),
            discount=self.mostly(0, "33.33", 100, "12.5"),
            tax_ids=self.mostly([1], None, [], [2, 1], [1, 2], [None]),
        )

    def order(self, id, lines):
        def make_picking():
            name = self.mostly(self.one("W/OUT/1", "W/OUT/2", "W/ret/3"))
            state = self.mostly("done", "cancel", "assigned", None)
            return {"id": self.mostly(self.order_id()), "name": name, "state": state}

        move_id, other_id = id * 3, self.move_id()
        return rows.order(
            id,
            sum(line["price_total"] for line in lines if line["order_id"] == id),
            state=self.mostly("done", "sale", "sale", "draft", "cancel"),
            channel=self.mostly("BODREXA Exprés", "Zelvaro", None),
            team_id=self.one(1, 2, None),
            team_name=self.mostly("Equipo Bodrexa", "Mostrador", None),
            channel_order_id=self.mostly(
                f"M{id}", None, "", "None", "M1", f"M{id + 1}", f"P{id}"
            ),
            channel_order_reference=self.mostly(f"R{id}", None, "", "R1", f"R{id + 1}"),
            pack_id=self.one(
                None, "None", f"P{id}", f"P{id}", self.one("", "P1", f"M{id + 1}")
            ),
            invoice_ids=self.mostly(
                self.mostly(
                    f"[{move_id}]",
                    f"[{move_id}, {other_id}, {move_id}]",
                    f"[{other_id},{move_id}]",
                ),
                *("[]", "False", "", None, f"[{move_id},]", f"{move_id}"),
            ),
            invoice_count=self.one(0, 0, 1, 2),
            partner_id=self.mostly(self.randrange(1, 60)),
            date_order=self.one(*_TIMES),
            create_date=self.one(*_TIMES),
            note=self.one(None, "", "Ring twice"),
            pickings=self.some(make_picking),
        )

    def moves_of(self, order):
        name, total = order["name"], order["amount_total"]
        if self.random() < 0.5:
            origin = self.mostly(
                f"{self.order_name()},  {name} ,,{name}", f"{name}0", None, ""
            )
            global_invoice = self.move(
                order["id"] * 3, origin, total + self.mostly(500, 1, 0)
            )
            yield global_invoice | {
                "partner_name": self.mostly(rows.GENERIC_PARTNER, *_PARTNERS)
            }
        else:
            yield self.move(
                order["id"] * 3, name, total + Decimal(self.one(*_AMOUNT_OFFSETS))
            )
        if self.random() < 0.2:
            yield self.move(order["id"] * 3 + 1, name, self.one(total, 10))
        if self.random() < 0.2:
            credit_note = self.move(
                order["id"] * 3 + 2, name, total + self.one(0, 1, 2)
            )
            yield credit_note | {
                "move_type": "out_refund",
                "name": self.one("/", "/", "/", "rinv/7"),
            }

    def move(self, id, origin, total):
        def make_attachment():
            model = self.mostly("account.move", "sale.order", None)
            name = self.one("a.XML", "b.pdf", "c.pdf", None)
            return {
                "id": self.mostly(self.randrange(999)),
                "name": name,
                "res_model": model,
            }

        def make_edi_record():
            name = self.mostly("CFDI (3.3)", "cfdi (3.3)", None)
            return {"id": self.mostly(self.randrange(999)), "edi_format_name": name}

        invoice_number = self.randrange(300)
        return rows.invoice(
            id,
            origin,
            total,
            name=self.mostly(
                f"INV/2023/{invoice_number:05d}", "/", "12", "A/12x", f"A/{10**18}"
            ),
            move_type=self.mostly("out_invoice", "entry", "out_refund"),
            state=self.one("posted", "posted", "posted", "posted", "draft", "cancel"),
            partner_name=self.mostly("A Buyer", *_PARTNERS),
            journal_id=self.one(1, 1, 2),
            team_id=self.one(1, 2, None),
            invoice_date=self.mostly(self.one(*_TIMES), None, "2024-03-01"),
            invoice_payment_term_id=self.one(1, 2, None),
            edi_state=self.one("sent", "to_send", None),
            reversed_entry_id=self.one(None, self.move_id()),
            cfdi_uuid=self.mostly(f"uuid-{id}", None, "", self.uuid()),
            usage=self.one("G03", None),
            origin=self.mostly(
                f"04|{self.uuid()}", None, None, "", "04|", f"4|uuid-{id}", "1|a|b"
            ),
            payment_method_id=self.one(1, None),
            attachments=self.some(make_attachment),
            edi_records=self.some(make_edi_record),
        )

    def move_line(self, id):
        return rows.move_line(
            id,
            self.mostly(self.move_id(), 3),
            self.one(*_QUANTITIES),
            self.one(*_PRICES),
            on_document=self.one(True, True, False),
            sequence=self.one(10, 10, 5),
            discount=self.mostly(0, "33.33", 100, "12.5"),
            tax_ids=self.mostly([1], None, [], [2, 1], [1, 2], [None]),
            sale_line_ids=self.some(lambda: self.mostly(self.randrange(600))),
            account_name=self.one(*_ACCOUNTS),
            balance=self.one(100, -100, 0),
            date=self.one(*_TIMES),
            date_maturity=self.one(None, *_TIMES),
        )

    def refund(self, order, lines):
        """Return (amount, SKU) for a refund close to the order total or to 1-2 units of a line."""
        candidate_lines = [
            line for line in lines if line["order_id"] == order["id"]
        ] or lines
        line = self.choice(candidate_lines)
        partial_amount = round(
            Decimal(line["price_unit"]) * Decimal("1.16") * self.one(1, 1, 2), 2
        )
        amount = self.one(
            order["amount_total"], partial_amount, partial_amount
        ) + Decimal(self.one(*_AMOUNT_OFFSETS))
        return amount, f"SKU{line['product_id']}"

    def payment(self, order, amount):
        shipping = self.one(0, 0, 0, 0, 20, None)
        return rows.payment(
            f"M{order['id']}",
            self.mostly(amount + (shipping or 0), None, 0),
            shipping,
            self.mostly(self.one(*_TIMES)),
            status_detail=self.one("refunded", "Refunded", None),
        )

    def market_order(self, order, sku):
        pack_id = self.mostly(self.one("None", order["pack_id"] or "None"), None, "P1")
        price = self.one(116, 58, 0, None)
        return rows.market_order(
            f"M{order['id']}", pack_id, self.mostly(sku), sku_unit_price=price
        )

    def settlement(self, order, amount):
        date_text = self.mostly(self.one(*_VALID_DATES), None, *_EDGE_CASE_DATES)
        order_id = self.mostly(f"M{order['id']}", None, "", ' "M",\r\n1\\')
        return rows.settlement(order_id, amount, date_text, fees=self.mostly(10))

    def fiscal_doc(self):
        return rows.fiscal_doc(
            self.uuid(),
            self.folio(),
            self.one(*_TIMES),
            series=self.mostly("PGA", "pga", None),
            total=self.one(116, 117, 58),
            subtotal=self.one(100, None),
        )

    def shipment(self):
        return rows.shipment(
            self.order_name(),
            self.folio(),
            self.mostly(self.one(*_TIMES)),
            team_name=self.mostly("BODREXA_Almacén", "Mostrador", None),
            out_ym=self.one(202301, 202304, 202312, 202401, None),
        )

    def xml(self, batch_number):
        path = (
            f"xml/lote {batch_number}/{self.uuid()}.{self.mostly('xml', 'XML', 'pdf')}"
        )
        return rows.folder_file(
            path, self.one(b"", b"\xff\x00" * 60, b"<a/>"), self.one(*_TIMES)
        )

    def export(self, file_number):
        def make_change_record():
            fields = {
                "name": self.one('Ñu "1"\n', "", False, None, 5),
                "state": self.one("sale", "done", "cancel", "", False, ["done"]),
                "partner_id": self.one(
                    [4, "A"], [5, ""], False, [4], ["4", "A"], [4, "A", 1], 4
                ),
                "team_id": self.one([2, "Team"], False, None),
                "amount_total": self.one(10, 2.675, 0.005, -1.005, 1e3, "10", False),
                "invoice_ids": self.one(
                    [], [3, 1, 3], False, [1, "2"], [1, None], "[1]"
                ),
                "note": self.one("Leave at door", False),
                "deleted": self.one(True, False, False, "true", 1),
            }
            changed_fields = dict(self.sample(list(fields.items()), self.randrange(5)))
            id = self.mostly(
                self.randrange(NUM_ORDERS - 30, NUM_ORDERS + 30), False, "7", 7.5
            )
            time = self.mostly(self.one("09:00:00", "10:00:00"), "25:00:00", "9:00:00")
            return rows.change(id, time, **changed_fields)

        lines = [
            self.mostly(make_change_record(), "", " ", '{"id": 1, "write_', "[]", "7")
            for _ in range(50)
        ]
        return rows.export(file_number, *lines)

    def list_row(self):
        name = self.one(
            *sorted(
                {name for names in _LIST_NAMES_BY_COLUMN.values() for name in names}
            )
        )
        values = {
            "so_name": self.mostly(self.order_name(), "", 'PV"1,\n'),
            "move_id": self.move_id(),
            "new_date": self.one(*_TIMES),
            "picking_id": self.order_id(),
            "folio": self.folio(),
            "marketplace_order_id": self.folio(),
        }
        row = {
            column: self.mostly(value)
            for column, value in values.items()
            if name in _LIST_NAMES_BY_COLUMN[column]
        }
        return {"list_name": name} | row
