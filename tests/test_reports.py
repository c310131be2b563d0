"""Tests for reports with no exact SQL equivalent, using brute-force results and error bounds."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations

import pytest

from cuadre import reports
from cuadre.definitions import get_definition
from tests.comparison import assert_same_rows, brute_force_connected_components, run_sql
from tests.rows import folder_file, fiscal_doc, invoice, market_order, order, payment

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_fiscal_files_are_validated_independently(spark, make_books):
    stamps = b'<Timbre/><Timbre UUID="aa"/><Timbre UUID="bb"/>'
    valid_xml = b'<Comprobante Total="115.995">' + stamps + b"</Comprobante>"
    prefixed_xml = b'<c:Comprobante xmlns:c="urn:x" Total="116"><c:Timbre UUID="aa"/></c:Comprobante>'
    # All but the first four payloads are intentionally corrupted.
    statuses = {
        valid_xml: "ok",
        prefixed_xml: "ok",
        valid_xml.replace(b" Total", b' xmlns="urn:x" Total'): "ok",
        b'\xef\xbb\xbf<?xml version="1.0" encoding="UTF-8"?>\r\n'
        + valid_xml
        + b"\r\n": "ok",
        valid_xml.replace(b'"aa"', b'"cc"'): "wrong_uuid",
        valid_xml.replace(b"115.995", b"115.994"): "wrong_total",
        valid_xml.replace(b"115.995", b"NaN"): "unreadable",
        valid_xml.replace(b"Comprobante", b"Factura"): "unreadable",
        valid_xml.replace(b"<Timbre/>", b"\xf1"): "unreadable",
        b'<Comprobante Total="116"><Extra><Timbre UUID="aa"/></Extra></Comprobante>': "unreadable",
        valid_xml + b"<more/>": "unreadable",
        valid_xml[:-3]: "unreadable",
        b"": "unreadable",
    }
    files = [folder_file(f"{i}/aa.XML", content) for i, content in enumerate(statuses)]
    extra_files = [
        folder_file("cc.xml", valid_xml.replace(b'"aa"', b'"cc"')),
        folder_file("aa.pdf", valid_xml),
    ]
    data_dir = make_books(
        folder_files=files + extra_files,
        fiscal_docs=[fiscal_doc("aA"), fiscal_doc("aa", total=5)],
    )
    actual = reports.fiscal_file_check(spark, data_dir)
    expected = [(row["path"], statuses[row["content"]]) for row in files]
    assert_same_rows(
        actual.select("path", "status"), [*expected, ("cc.xml", "not_in_registry")]
    )
    assert_same_rows(
        actual.filter("status IN ('ok', 'unreadable')")
        .select("xml_uuid", "xml_total")
        .distinct(),
        [("AA", Decimal(116)), (None, None)],
    )


def test_billing_clusters_match_brute_force_connected_components(spark, messy_dir):
    orders = run_sql(get_definition("order_invoice_ids"), messy_dir).to_pylist()

    def are_linked(a, b):
        key_cols = ("channel_order_id", "pack_id")
        same_key = any(
            a[name] == b[name] and a[name] not in (None, "", "None")
            for name in key_cols
        )
        return same_key or set(a["ids"]) & set(b["ids"])

    edges = [(a["id"], b["id"]) for a, b in combinations(orders, 2) if are_linked(a, b)]
    component_ids = brute_force_connected_components(edges)
    clusters = defaultdict(list)
    for row in orders:
        clusters[component_ids.get(row["id"], row["id"])].append(row)
    expected = [
        (
            row["id"],
            cluster_id,
            len(rows),
            sum(member["amount_total"] for member in rows),
        )
        for cluster_id, rows in clusters.items()
        for row in rows
    ]
    assert max(map(len, clusters.values())) > 20
    assert_same_rows(reports.billing_clusters(spark, messy_dir), expected)


def test_buyer_estimates_are_within_five_percent(spark, make_books):
    rng = random.Random(0)
    orders = [
        order(
            id,
            state=rng.choice(["done", "sale", "sale", "cancel"]),
            team_id=rng.choice([1, 1, None]) if id > 3 else 9,
            partner_id=rng.choice(
                [None, 7, rng.randrange(30_000), rng.randrange(30_000)]
            ),
            date_order=f"2023-0{rng.randint(1, 3)}-01",
        )
        for id in range(40_000)
    ]
    buyers = defaultdict(list)
    for row in orders:
        if row["state"] != "cancel" and row["partner_id"] is not None:
            team = row["team_id"]
            ym = 202300 + int(row["date_order"][6])
            levels = {
                "team_month": (team, ym),
                "team": (team, None),
                "month": (None, ym),
            }
            for level, group in (levels | {"all": (None, None)}).items():
                buyers[level, *group].append(row["partner_id"])

    actual = reports.approx_monthly_buyers(
        spark, make_books(sale_orders=orders)
    ).collect()
    assert_same_rows(
        [row[:4] for row in actual], [(*key, len(ids)) for key, ids in buyers.items()]
    )
    for row in actual:
        assert row.buyers == pytest.approx(len(set(buyers[row[:3]])), rel=0.05, abs=2)


def test_frequent_skus_are_detected_when_cardinality_exceeds_sketch_capacity(
    spark, make_books
):
    counts = {"top": 6000, "just frequent": 200, "too rare": 99, None: 500}
    skus = [*Counter(counts).elements(), *(f"rare {i}" for i in range(13_701))]
    random.Random(0).shuffle(skus)
    orders = [market_order(f"M{id}", sku_id=sku) for id, sku in enumerate(skus)]
    data_dir = make_books(
        market_orders=[*orders, *orders[:900], market_order("kept", sku_id="top")],
        payments=[*(payment(row["order_id"], 5) for row in orders), payment("kept", 0)],
    )
    actual = reports.approx_frequent_refunded_skus(spark, data_dir).collect()
    assert sorted(row.sku_id for row in actual) == ["just frequent", "top"]
    for row in actual:
        assert row.total_pairs == 20_000
        assert row.refunded_orders == pytest.approx(counts[row.sku_id], abs=100)


@pytest.fixture
def crowded_dir(make_books):
    """Create a skewed dataset where 300 orders and 1,500 refunds share one marketplace ID."""
    rng = random.Random(0)

    def random_timestamp():
        return datetime(2023, 1, 1) + timedelta(hours=rng.randrange(2000))

    return make_books(
        sale_orders=[
            order(id, channel_order_id="M", date_order=random_timestamp())
            for id in range(300)
        ],
        payments=[payment("M", 5, time=random_timestamp()) for _ in range(1500)],
    )


@pytest.mark.parametrize("books", ["sample_dir", "messy_dir", "crowded_dir"])
def test_delay_percentile_rank_error_is_within_one_percent(spark, request, books):
    data_dir = request.getfixturevalue(books)
    all_pairs_sql = """
        SELECT year(date_order) * 100 + month(date_order) AS ym,
            list((epoch_us(payment_date_last_modified) - epoch_us(date_order)) // 1000000) AS delays
        FROM sale_orders JOIN payments ON order_id = channel_order_id
        WHERE refunded_amt > 0 AND payment_date_last_modified >= date_order
        GROUP BY 1
    """
    delays_by_month = {
        row["ym"]: sorted(row["delays"])
        for row in run_sql(all_pairs_sql, data_dir).to_pylist()
    }

    actual = reports.approx_refund_delay_percentiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in actual],
        [(ym, len(d), d[-1]) for ym, d in delays_by_month.items()],
    )
    for row in actual:
        delays = delays_by_month[row.ym]
        tolerance = 0.01 * row.refund_count + 1
        for quantile, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            first_rank = bisect_left(delays, value) + 1
            last_rank = bisect_right(delays, value)
            assert first_rank <= last_rank
            assert (
                first_rank - tolerance
                <= quantile * row.refund_count
                <= last_rank + tolerance
            )


def test_delay_percentiles_are_exact_when_orders_and_refunds_share_one_id(
    spark, make_books
):
    rng = random.Random(1)
    start = datetime(2023, 5, 25)
    order_times = [start + timedelta(hours=rng.randrange(300)) for _ in range(300)]
    refund_times = [
        start + timedelta(minutes=rng.randrange(40_000)) for _ in range(1000)
    ]
    refund_times += refund_times[:1] * 500
    data_dir = make_books(
        sale_orders=[
            order(n, channel_order_id="M", date_order=t)
            for n, t in enumerate(order_times)
        ],
        payments=[payment("M", 1, time=time) for time in refund_times],
    )
    expected = []
    for month in (5, 6):
        pairs = (
            (o, r)
            for o in order_times
            if o.month == month
            for r in refund_times
            if r >= o
        )
        delays = sorted(int((r - o).total_seconds()) for o, r in pairs)
        ranks = [
            math.ceil(len(delays) * percentile / 100)
            for percentile in (100, 50, 90, 99)
        ]
        expected.append(
            (202300 + month, len(delays), *(delays[rank - 1] for rank in ranks))
        )
    assert_same_rows(reports.approx_refund_delay_percentiles(spark, data_dir), expected)


def test_audit_sample_is_uniform_within_strata_and_deterministic(spark, make_books):
    moves = [invoice(id, journal_id=id // 200) for id in range(4010)]
    moves += [invoice(5000, state="draft"), invoice(5001, invoice_date=None)]
    sample = reports.audit_sample(spark, make_books(moves=moves)).collect()

    strata = Counter((row.journal_id, row.stratum_size, row.weight) for row in sample)
    assert strata == {(journal, 200, 8.0): 25 for journal in range(20)} | {
        (20, 10, 1.0): 10
    }
    positions = [
        (row.move_id % 200 + 0.5) / 200 for row in sample if row.stratum_size == 200
    ]
    assert sum(positions) / len(positions) == pytest.approx(
        0.5, abs=1.5 / math.sqrt(len(positions))
    )

    reordered_dir = make_books(moves=moves[::-1])
    assert_same_rows(reports.audit_sample(spark, reordered_dir), sample)
    assert set(reports.audit_sample(spark, reordered_dir, seed=1).collect()) != set(
        sample
    )
