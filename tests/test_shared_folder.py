"""Tests for how jobs list and read files in a real directory tree, using synthetic data."""

import json

import pytest
from pyarrow import fs
from pyspark.errors import PythonException

from cuadre import Settings, plans
from cuadre.plans.correcting import plan_attachments
from cuadre.plans.steps import resume_step
from cuadre.sources import shared_folder
from cuadre.sources.books import Books
from cuadre.sources.files import Folder
from cuadre.sources.shared_folder import FolderTree
from tests.comparison import assert_same_rows
from tests.rows import (
    change,
    export,
    folder_file,
    fiscal_doc,
    invoice,
    order,
    order_line,
)


@pytest.fixture
def tree(tmp_path):
    return tmp_path / "año 2024+1"


def write_tree(tree, files):
    for row in files:
        (tree / row["path"]).parent.mkdir(parents=True, exist_ok=True)
        (tree / row["path"]).write_bytes(row["content"])
    return Settings(shared_folder=str(tree))


@pytest.fixture
def openable(tree, monkeypatch):
    """Return a file name allowlist. Other files are deleted after listing, so opening them fails."""
    allowed_names = set()
    list_files = FolderTree.listing.func

    def list_then_delete_others(folder):
        listing_df = list_files(folder)
        for path in tree.rglob("*.*"):
            if path.name not in allowed_names:
                path.unlink()
        return listing_df

    monkeypatch.setattr(FolderTree.listing, "func", list_then_delete_others)
    return allowed_names


def test_invoice_run_opens_only_required_files(
    spark, make_books, tmp_path, tree, openable, monkeypatch
):
    monkeypatch.setattr(shared_folder, "_NAMES_PER_BATCH", 64)
    ids = range(1000)
    data_dir = make_books(
        sale_orders=[order(id, channel="Bodrexa", team_name="Bodrexa") for id in ids],
        order_lines=[order_line(id, id) for id in ids],
        fiscal_docs=[fiscal_doc(f"u{id}", f"R{id}") for id in ids],
    )
    write_tree(tree, [folder_file(f"xml/{id % 2}/u{id}.xml", b"<a/>") for id in ids])
    (tmp_path / "folios.csv").write_text("folio\nR7\nR500\nR999\n")
    openable |= {"u7.xml", "u500.xml", "u999.xml"}

    sheets = {"unit": str(tmp_path / "folios.csv")}
    invoiced_df = plans.invoice_run(spark, data_dir, sheets, xml_dir=str(tree))
    assert_same_rows(
        invoiced_df.select("file_name", "datas"), [(n, "PGEvPg==") for n in openable]
    )


def test_filesystem_listing_matches_local_listing(spark, tree, monkeypatch):
    paths = [f"xml/{id % 3}/u{id}.xml" for id in range(50)] + ["top.xml", "xml/.hidden"]
    write_tree(tree, map(folder_file, paths))
    (tree / "empty").mkdir()
    local_listing_df = FolderTree(spark, str(tree)).listing
    assert_same_rows(local_listing_df.select("path"), [(path,) for path in paths])
    filesystem = fs.SubTreeFileSystem(str(tree.parent), fs.LocalFileSystem())
    monkeypatch.setattr(Folder, "for_tasks", lambda _: (filesystem, tree.name))
    assert_same_rows(FolderTree(spark, str(tree)).listing, local_listing_df)


def test_file_deleted_after_listing_fails_run_and_is_reported_missing_on_retry(
    spark, make_books, out_dir, tree, openable
):
    data_dir = make_books(
        moves=[invoice(1), invoice(2), invoice(3, cfdi_uuid="UUID-1")]
    )
    settings = write_tree(
        tree, [folder_file("a/uuid-1.xml", b""), folder_file("uuid-2.xml")]
    )
    openable.add("uuid-1.xml")
    with pytest.raises(PythonException, match="uuid-2.xml"):
        plans.attach_fiscal_files(spark, data_dir, out_dir, settings)
    attachments_df = plans.attach_fiscal_files(spark, data_dir, out_dir, settings)
    assert_same_rows(
        attachments_df.select("move_id", "outcome", "datas"),
        [(1, "attached", ""), (2, "file_missing", None), (3, "attached", "")],
    )


def test_completed_step_reruns_when_new_file_arrives(spark, make_books, out_dir, tree):
    data_dir = make_books(moves=[invoice(1)])
    for name, outcome in [("other.xml", "file_missing"), ("uuid-1.xml", "attached")]:
        books = Books(spark, data_dir, out_dir)
        settings = write_tree(tree, [folder_file(name)])
        assert (
            resume_step(books, "attach", settings, plan_attachments).first().outcome
            == outcome
        )
