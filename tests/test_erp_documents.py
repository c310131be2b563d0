"""Tests for loading ERP document and line exports. All data, valid or malformed, is synthetic."""

import json
import random
from datetime import date
from decimal import Decimal

import pytest

from cuadre.plans import load_erp_documents
from cuadre.sources import erp_entities
from cuadre.sources.books import Books
from cuadre.sources.schemas import SOURCE_TABLES
from tests.comparison import assert_same_rows
from tests.rows import order

SPECIAL_CHARS_TEXT = 'Año "2"\r\n\u2028\U0001f9fe '
MALFORMED_LINES = {
    '{"id": 3, "name": "cut': "not_an_object",
    '{"id": 3} junk': "not_an_object",
    '{"id": false}': "no_key",
    '{"id": 3, "amount_total": "much"}': "bad_amount_total",
    '{"id": 3, "invoice_date": "2023-02-31"}': "bad_invoice_date",
    '{"id": 3, "partner_id": 50}': "bad_partner_id",
}
EXPORTS = {
    "move": [
        {
            "id": 1,
            "name": "false",
            "partner_id": [50, SPECIAL_CHARS_TEXT],
            "amount_total": 0.1,
            "ref": "",
        },
        {
            "id": 2,
            "name": False,
            "partner_id": [51, False],
            "invoice_date": "2023-05-02",
        },
        "",
        *MALFORMED_LINES,
    ],
    "move_line": [
        {"id": 4, "move_id": 1, "on_document": False, "tax_ids": [], "balance": -7}
    ],
    "order_line": [
        {"id": 5, "order_id": [1, "PV1"], "product_id": False, "tax_ids": [2, 1]}
    ],
    "attachment": [
        {"move_id": move_id, "id": id, "name": "a.xml"}
        for move_id, id in [(1, 9), (1, 8), (1, 9), (77, False)]
    ],
    "edi_record": [
        {"move_id": 1, "id": 6, "edi_format_id": [2, "CFDI"], "state": "sent"}
    ],
}


def test_loads_exports_into_tables_idempotently(spark, make_books, tmp_path, out_dir):
    data_dir = make_books(sale_orders=[order(1)])
    for entity, lines in EXPORTS.items():
        text = "\n".join(
            line if isinstance(line, str) else json.dumps(line) for line in lines
        )
        (tmp_path / f"{entity}.jsonl").write_text(text)

    load_erp_documents(spark, str(tmp_path), out_dir, data_dir)
    nulls = (None,) * 6
    assert_same_rows(
        load_erp_documents(spark, str(tmp_path), out_dir, data_dir),
        [
            (
                "move",
                1,
                None,
                "false",
                None,
                None,
                50,
                SPECIAL_CHARS_TEXT,
                Decimal("0.10"),
                None,
            ),
            ("move", 2, None, None, None, None, 51, None, None, date(2023, 5, 2)),
            ("move_line", 4, 1, None, None, [], None, None, -7, None),
            ("order_line", 5, 1, None, None, [2, 1], None, None, None, None),
            *(("attachment", id, 1, "a.xml", *nulls) for id in (9, 8, 9)),
            ("attachment", None, 77, "a.xml", *nulls),
            ("edi_record", 6, 1, None, "sent", None, 2, "CFDI", None, None),
        ],
    )

    books = Books(spark, out_dir)
    for table in ("moves", "move_lines", "order_lines"):
        assert books[table].schema == SOURCE_TABLES[table]
    assert_same_rows(
        books["moves"].select("id", "ref", "attachments.id", "edi_records"),
        [(1, None, [9, 8, 9], [(6, 2, "CFDI", None, "sent")]), (2, None, [], [])],
    )
    assert books["move_lines"].first().on_document is False
    assert books["order_lines"].first().order_name == books["sale_orders"].first().name
    assert_same_rows(
        books["erp_document_quarantine"].select("raw", "problem"),
        [*MALFORMED_LINES.items()],
    )


def test_well_typed_lines_skip_variant_parsing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        erp_entities, "with_json", lambda *_: pytest.fail("read as variants")
    )
    moves = [*EXPORTS["move"][:2], {"extra": [1.5, "x"], "ref": '"id":false', "id": 3}]
    (tmp_path / "move.jsonl").write_text("\n".join(map(json.dumps, moves)))
    actual_df = erp_entities.read_entity(
        spark, str(tmp_path), erp_entities.ENTITIES["move"]
    )
    assert_same_rows(
        actual_df.select("id", "partner_name", "ref", "problem"),
        [
            (1, SPECIAL_CHARS_TEXT, None, None),
            (2, None, None, None),
            (3, None, '"id":false', None),
        ],
    )


@pytest.mark.parametrize("name", ["move", "move_line"])
def test_bulk_parsing_matches_variant_parsing(spark, tmp_path, name):
    entity = erp_entities.ENTITIES[name]
    rng = random.Random(3)
    values = [
        None,
        False,
        True,
        "",
        "false",
        "12",
        SPECIAL_CHARS_TEXT,
        '"id":false',
        "\\",
        "\0",
        "\ud800",
        {},
    ]
    values += [
        0,
        -7,
        2**31,
        10**17,
        2**63,
        0.1,
        1.005,
        999.99,
        999.999,
        1e30,
        [],
        [2, None, 1],
    ]
    values += [
        [False],
        [5, SPECIAL_CHARS_TEXT],
        [5, ""],
        [5, False],
        [False, "x"],
        [5, "]", 6],
        [[1]],
        [5, 6],
    ]
    values += [
        "2024-02-29",
        "2023-02-29",
        "1900-02-29",
        "2023-04-31",
        "2023-12-31",
        "2023-1-1",
    ]
    literals = [
        *map(json.dumps, values),
        "-0",
        "-0.00",
        "01",
        "1.",
        "1e2",
        '"ñ"',
        '"\t"',
        "[1,]",
    ]
    field_names = [*entity.schema.names, "extra", "i", "ids", "ID"]
    members = [f'"{field}":{value}' for field in field_names for value in literals]
    non_id_members = [member for member in members if not member.startswith('"id"')]
    lines = [f"{{{member}}}" for member in members] + [
        f'{{ {m} , "id": 1}}' for m in non_id_members
    ]
    lines += [
        rng.choice(lines) + suffix
        for suffix in ("x", " ", ",", "]", "{}")
        for _ in range(20)
    ]
    (tmp_path / "a.jsonl").write_bytes(
        "\n".join(lines).encode() + b'\n{"id":1,"name":"\xff"}'
    )
    (tmp_path / "b.jsonl").write_text('{"id":1,"name":"a","name":false}\n{"id":2}')

    location_expr = "struct(_metadata.file_path AS file, monotonically_increasing_id() AS line) AS place"
    raw_df = spark.read.text(str(tmp_path)).selectExpr("value AS raw", location_expr)
    expected_df = erp_entities._parse_lines_as_variant(raw_df, entity).drop("place")
    actual_df = erp_entities.read_entity(spark, str(tmp_path), entity)
    assert_same_rows(actual_df.select(expected_df.columns), expected_df)
