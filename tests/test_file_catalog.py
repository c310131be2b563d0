"""Tests for incremental runs of the fiscal XML catalog. All files are synthetic."""

import os

from cuadre import Settings, plans, reports
from tests.comparison import assert_same_rows
from tests.rows import fiscal_doc


def test_reads_only_new_and_modified_files(spark, make_books, out_dir, tmp_path):
    xml_dir = tmp_path / "xml"
    xml_dir.mkdir()

    def write_xml(name, total=116, mtime=1000):
        stamp = f'<Timbre UUID="{name}"/>'
        (xml_dir / f"{name}.xml").write_text(
            f'<Comprobante Total="{total}">{stamp}</Comprobante>'
        )
        os.utime(xml_dir / f"{name}.xml", (mtime, mtime))

    def run_catalog(registered_names):
        data_dir = make_books(
            fiscal_docs=[fiscal_doc(name) for name in registered_names]
        )
        settings = Settings(shared_folder=str(xml_dir))
        catalog_df = plans.catalog_fiscal_files(spark, data_dir, out_dir, settings)
        return [
            (row.change, row.status) for row in catalog_df.orderBy("path").collect()
        ]

    for name in "abcde":
        write_xml(name)
    (xml_dir / "notes.txt").write_text("no fiscal document")
    assert run_catalog("abcd") == [("new", "ok")] * 4 + [("new", "not_in_registry")]

    # This file would be reported as unreadable if it were read again.
    write_xml("a", total="junk")
    write_xml("b", mtime=2000)
    write_xml("c", total=1, mtime=2000)
    (xml_dir / "d.xml").unlink()
    write_xml("f", total="junk")
    assert run_catalog("abcde") == [
        ("unchanged", "ok"),
        ("touched", "ok"),
        ("altered", "wrong_total"),
        ("vanished", None),
        ("unchanged", "ok"),
        ("new", "unreadable"),
    ]

    write_xml("d", total=2)
    assert run_catalog("abcde")[2:4] == [
        ("unchanged", "wrong_total"),
        ("altered", "wrong_total"),
    ]


def test_incremental_runs_match_full_scan(spark, messy_dir, out_dir):
    full_scan_df = reports.fiscal_file_check(spark, messy_dir)
    for change in ("new", "unchanged"):
        catalog_df = plans.catalog_fiscal_files(spark, messy_dir, out_dir)
        assert_same_rows(catalog_df.select(full_scan_df.columns), full_scan_df)
        assert_same_rows(catalog_df.select("change").distinct(), [(change,)])


def test_empty_folder_produces_empty_catalog(spark, make_books):
    assert plans.catalog_fiscal_files(spark, make_books()).isEmpty()
