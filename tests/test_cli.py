"""Tests for the command-line interface."""

import csv

import pytest

from cuadre.cli import build_parser, discover_commands, main
from cuadre.settings import LedgerAccounts, read_settings
from tests.rows import credit_note, invoice, work_list_rows, order, settlement

pytestmark = pytest.mark.usefixtures("spark")


def read_saved_rows(folder):
    csv_texts = (path.read_text() for path in folder.glob("*.csv"))
    return [row for text in csv_texts for row in csv.DictReader(text.splitlines())]


def test_help_lists_all_commands():
    assert set(discover_commands()) <= set(build_parser().format_help().split())


def test_job_accepts_run_date_and_saves_csv(make_books, out_dir, tmp_path):
    data_dir = make_books(
        moves=[credit_note(1)], work_lists=work_list_rows("redate", "move_id", 1)
    )
    io_args = ["--data", data_dir, "--out", out_dir, "--save", str(tmp_path / "report")]
    main(["redate_drafts", *io_args, "--run-date", "2024-04-02", "--format", "csv"])
    (row,) = read_saved_rows(tmp_path / "report")
    assert (row["outcome"], row["new_date"]) == ("redated", "2024-04-02")


def test_report_accepts_period_and_rules(make_books, tmp_path):
    data_dir = make_books(
        sale_orders=[order(1)],
        moves=[invoice(1, "PV1")],
        settlements=[settlement("M1", 116, "9/2/2024")],
    )
    io_args = [
        "--data",
        data_dir,
        "--save",
        str(tmp_path / "report"),
        "--format",
        "csv",
    ]
    main(
        [
            "refund_candidates",
            *io_args,
            "--period",
            "2024-02-01",
            "2024-02-29",
            "--rules",
            "3",
        ]
    )
    assert [row["order_name"] for row in read_saved_rows(tmp_path / "report")] == [
        "PV1"
    ]


def test_loads_settings_file_and_applies_flag_overrides(make_books, tmp_path):
    data_dir = make_books(
        sale_orders=[order(1)],
        moves=[invoice(1, "PV1")],
        settlements=[settlement("M1", 118, "9/2/2024")],
    )
    settings_path = tmp_path / "shop.toml"
    settings_path.write_text(
        "tolerance = 2.50\n"
        "period = {start = 2020-01-01, end = 2020-01-31}\n"
        'accounts = {revenue = "400 Sales", cost_codes = ["500"]}\n'
    )
    assert read_settings(settings_path).accounts == LedgerAccounts(
        "400 Sales", cost_codes=("500",)
    )
    io_args = [
        "--data",
        data_dir,
        "--save",
        str(tmp_path / "report"),
        "--format",
        "csv",
    ]
    flags = [
        "--settings",
        str(settings_path),
        "--period",
        "2024-02-01",
        "2024-02-29",
        "--rules",
        "3",
    ]
    main(["refund_candidates", *io_args, *flags])
    assert [row["order_name"] for row in read_saved_rows(tmp_path / "report")] == [
        "PV1"
    ]


def test_csv_output_serializes_arrays_as_json(make_books, tmp_path):
    data_dir = make_books(
        sale_orders=[order(1)], moves=[credit_note(id, "PV1") for id in (8, 9)]
    )
    io_args = ["--data", data_dir, "--save", str(tmp_path / "report")]
    main(["overcredited_orders", *io_args, "--format", "csv"])
    assert [row["note_ids"] for row in read_saved_rows(tmp_path / "report")] == [
        "[8,9]"
    ]
