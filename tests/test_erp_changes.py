"""Tests for the ERP commands generated by diffing two snapshots, on hand-computed cases."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cuadre import plans
from cuadre.sources.id_ranges import IDS_PER_RANGE_KEY
from tests.comparison import assert_same_rows
from tests.metering import capture_io_metrics
from tests.rows import (
    invoice,
    work_list_rows,
    move_line,
    order,
    order_line,
    write_tables,
)


def read_exported_records(out_dir):
    files = Path(out_dir).glob("erp_commands/*/*.json")
    return [
        json.loads(line) for path in files for line in path.read_text().splitlines()
    ]


def test_exports_one_command_per_changed_record_idempotently(spark, tmp_path, out_dir):
    def make_pickings(*states):
        return [{"id": 5, "state": state} for state in states]

    def make_edi_records(*ids):
        return [
            {"id": id, "attachment_id": id // 10 or None, "state": "sent"} for id in ids
        ]

    old_dir = write_tables(
        tmp_path / "old",
        sale_orders=[
            order(1, invoice_ids="False", pickings=make_pickings("draft", "waiting")),
            order(2, invoice_ids="[3,4]"),
            order(3, invoice_ids=None),
        ],
        order_lines=[order_line(1, 1, qty_delivered=0), order_line(2, 1)],
        moves=[
            invoice(1, usage="G03", edi_records=make_edi_records(1, 1, 20)),
            invoice(2),
        ],
        move_lines=[move_line(1, 1)],
    )
    new_dir = write_tables(
        tmp_path / "new",
        sale_orders=[
            order(1, invoice_ids="[7]", pickings=make_pickings("draft", "done")),
            order(2, invoice_ids="[3, 4]", note="not compared"),
            order(3),
        ],
        order_lines=[order_line(1, 1, qty_delivered=1.5)],
        moves=[
            invoice(
                1, invoice_date="2024-01-31", edi_records=make_edi_records(1, 30, 30)
            ),
            invoice(2),
        ],
        move_lines=[move_line(1, 1, date_maturity="2024-01-31")],
    )
    expected = [
        ("order", "write", 1, None, "invoice_ids", "[]", "[7]"),
        ("picking", "write", 5, 1, "state", "waiting", "done"),
        ("order_line", "write", 1, 1, "qty_delivered", "0.0000", "1.5000"),
        ("order_line", "unlink", 2, 1, "qty_delivered", "1.0000", None),
        ("move", "write", 1, None, "invoice_date", "2023-05-02", "2024-01-31"),
        ("move", "write", 1, None, "usage", "G03", None),
        ("move_line", "write", 1, 1, "date_maturity", None, "2024-01-31"),
        ("edi_record", "unlink", 1, 1, "attachment_id", None, None),
        ("edi_record", "unlink", 20, 1, "attachment_id", "2", None),
        *[("edi_record", "create", None, 1, "attachment_id", None, "3")] * 2,
    ]
    for _ in range(2):
        assert_same_rows(
            plans.export_erp_changes(spark, old_dir, new_dir, out_dir), expected
        )
    commands = read_exported_records(out_dir)
    (move_command,) = [command for command in commands if command["entity"] == "move"]
    assert len(commands) == len(expected) - 1
    assert move_command["changes"][1] == {
        "field": "usage",
        "old_value": "G03",
        "new_value": None,
    }

    write_tables(tmp_path / "new", move_lines=[])
    with pytest.raises(ValueError, match="write to a new folder"):
        plans.export_erp_changes(spark, old_dir, new_dir, out_dir)


def test_identical_snapshots_produce_no_commands(spark, messy_dir):
    assert plans.export_erp_changes(spark, messy_dir, messy_dir).isEmpty()


def test_diffs_only_written_partitions_and_exports_new_records_in_full(
    spark, make_books, tmp_path, out_dir, configure
):
    configure({IDS_PER_RANGE_KEY: "100"})
    data_dir = make_books(
        sale_orders=[order(1)],
        order_lines=[order_line(1, 1)],
        moves=[
            invoice(id, state="draft" if id == 250 else "posted") for id in range(3000)
        ],
        work_lists=work_list_rows("post", "move_id", 250)
        + work_list_rows("global_invoice", "so_name", "PV1"),
    )
    snapshot_path = f"{data_dir}/moves.parquet"
    new_dir = str(tmp_path / "new")
    pq.write_table(pq.read_table(snapshot_path), snapshot_path, row_group_size=100)
    plans.post_documents(spark, data_dir, new_dir)
    plans.invoice_global(spark, data_dir, new_dir)

    compared_fields = {"move": ["state"], "order": ["invoice_ids"]}
    with capture_io_metrics(spark) as metrics:
        changes_df = plans.export_erp_changes(
            spark, data_dir, new_dir, out_dir, compared_fields
        )
    assert metrics.rows_by_table["moves"] == 100
    assert_same_rows(
        changes_df.filter(
            "action = 'write' OR field IN ('invoice_origin', 'move_id')"
        ).distinct(),
        [
            ("move", "write", 250, None, "state", "draft", "posted"),
            ("order", "write", 1, None, "invoice_ids", "[]", "[3000]"),
            ("move", "create", None, None, "invoice_origin", None, "PV1"),
            ("move_line", "create", None, 3000, "move_id", None, "3000"),
        ],
    )
