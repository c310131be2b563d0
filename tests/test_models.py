"""Tests for the refund models: holdout accuracy, data leakage and hand-computed cases."""

import math
from statistics import fmean

import pytest
from pyspark.ml.classification import LogisticRegressionModel

from cuadre import models
from cuadre.definitions import get_definition
from cuadre.models.refund_risk import MODEL_MARKER
from cuadre.sources.output import OutputFolder
from tests.comparison import assert_same_rows, run_sql
from tests.rows import order, order_line, payment, settlement


def test_risk_model_outperforms_base_rate_on_holdout_orders(spark, sample_dir, out_dir):
    orders = run_sql(get_definition("ever_refunded"), sample_dir).to_pylist()
    train = [row for row in orders if f"{row['date_order']:%Y-%m}" < "2023-11"]
    holdout = [row for row in orders if f"{row['date_order']:%Y-%m}" >= "2023-11"]
    base_rate = fmean(row["refunded"] for row in train)

    scores = models.refund_risk_model(spark, sample_dir, out_dir).collect()

    assert_same_rows(
        [row[:2] for row in scores], [(row["id"], row["refunded"]) for row in holdout]
    )
    brier_score = fmean((row.risk - row.refunded) ** 2 for row in scores)
    assert brier_score < 0.9 * fmean((base_rate - row.refunded) ** 2 for row in scores)
    assert LogisticRegressionModel.load(OutputFolder(spark, out_dir).mark(MODEL_MARKER))


def test_risk_model_has_no_leakage_from_post_order_events(spark, make_books):
    train_orders = [order(id, team_id=id % 2) for id in range(40)]
    refunds = [settlement(f"M{id}", 5) for id in range(1, 40, 2)]

    def predict_risk(holdout_refunds, **overrides):
        holdout = [
            order(id, team_id=id % 2, date_order="2023-11-01", **overrides)
            for id in (50, 51)
        ]
        data_dir = make_books(
            sale_orders=train_orders + holdout, settlements=refunds + holdout_refunds
        )
        return dict(
            models.refund_risk_model(spark, data_dir)
            .select("order_id", "risk")
            .collect()
        )

    baseline_scores = predict_risk([])
    assert baseline_scores[50] < 0.5 < baseline_scores[51]
    post_refund_scores = predict_risk(
        [settlement("M50", 5)], state="cancel", invoice_count=2
    )
    assert post_refund_scores == pytest.approx(baseline_scores)


def test_risk_model_handles_empty_training_set(spark, make_books):
    data_dir = make_books(sale_orders=[order(1, date_order="2024-01-01")])
    assert_same_rows(models.refund_risk_model(spark, data_dir), [(1, False, 0.5)])


def test_chain_ladder_matches_hand_computed_estimates(spark, make_books):
    months = ("2023-11-15", "2023-12-15", "2024-01-15")
    amounts = {1: (100, 50, 30), 2: (999, 100, 150), 3: (0, 0, 10)}
    data_dir = make_books(
        sale_orders=[order(id, date_order=month) for id, month in zip(amounts, months)],
        payments=[
            payment(f"M{id}", amount, time=month)
            for id in amounts
            for amount, month in zip(amounts[id], months)
        ],
    )
    # Cumulative refunds double in the second month (400 / 200) and grow by 20% in the third.
    assert_same_rows(
        models.refund_reserve_estimate(spark, data_dir),
        [
            (202311, 2, 180, 1.0, 180.0),
            (202312, 1, 250, 1.2, 300.0),
            (202401, 0, 10, 2.4, 24.0),
        ],
    )


def test_injected_anomalies_score_highest_with_expected_signal(spark, make_books):
    return_pickings = [{"id": 1, "name": "W/RET/1", "state": "done"}]
    orders = {
        id: order(id, partner_id=100 + id, pickings=return_pickings) for id in range(50)
    }
    refunds = {id: settlement(f"M{id}", 116) for id in orders}
    refunds[1] = settlement("M1", 500)
    refunds[2] = settlement("M2", 116, "1/1/2024")
    orders[3]["pickings"] = None
    orders[4]["partner_id"] = orders[5]["partner_id"]
    data_dir = make_books(
        sale_orders=list(orders.values()),
        order_lines=[order_line(id, id) for id in orders],
        settlements=list(refunds.values()),
    )
    scores = models.refund_anomaly_scores(spark, data_dir)
    assert scores.count() == 50
    assert_same_rows(
        scores.filter("score > 0").select("order_name", "main_signal", "score"),
        [
            ("PV1", "amount", math.log(50)),
            ("PV2", "delay", math.log(50)),
            ("PV3", "no_return", math.log(50)),
            ("PV4", "buyer", math.log(25)),
            ("PV5", "buyer", math.log(25)),
        ],
    )


def test_anomaly_score_increases_with_refund_amount(spark, make_books):
    multipliers = {1: 1, 2: 10, 3: 11, 4: 10_000, 5: 10**9}
    data_dir = make_books(
        sale_orders=[order(id) for id in multipliers],
        settlements=[
            settlement(f"M{id}", 116 * factor) for id, factor in multipliers.items()
        ],
    )
    scores = models.refund_anomaly_scores(spark, data_dir).select("order_name", "score")
    assert_same_rows(
        scores, [(f"PV{id}", math.log(5 / (6 - id))) for id in multipliers]
    )


def test_all_refunds_in_messy_dataset_are_scored(spark, messy_dir):
    scores = models.refund_anomaly_scores(spark, messy_dir).filter("score >= 0")
    refunds = run_sql(get_definition("order_refund_totals"), messy_dir).select(
        ["order_name", "feed"]
    )
    assert_same_rows(scores.select("order_name", "feed"), refunds.to_pylist())
