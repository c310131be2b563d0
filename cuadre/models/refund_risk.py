"""Predict the probability that an order is refunded, using features known at order time."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    dayofweek,
    floor,
    lit,
    log2,
    lower,
    pmod,
    struct,
    trim,
    when,
)

from cuadre.functions.dates import start_of_day
from cuadre.operators.joins import with_match_flag
from cuadre.operators.lineage import stage
from cuadre.refunds.feeds import get_refunded_order_ids
from cuadre.sources.books import Books
from cuadre.sources.output import Replace

MODEL_MARKER = "refund_risk_model"

_NUM_FEATURES = 4096
# An order's categories are hashed into this many buckets before they are collected.
_CATEGORY_BUCKETS = 256
# Gaussian (L2) prior on the weights: a feature needs tens of orders to affect a prediction.
_PRIOR_PRECISION = 16.0
# Each iteration scans the training set; more iterations barely change the held-out error.
_MAX_ITERATIONS = 15


def refund_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: date = date(2023, 11, 1),
) -> DataFrame:
    """Train on the orders placed before `train_before` and score all later ones.

    A refund on a global invoice is laborious to credit, so high-risk orders are better invoiced
    individually. The model is a logistic regression. It is saved in the output folder, its path is
    recorded in the `refund_risk_model` marker, and scoring uses the saved model.
    """
    books = Books(spark, data_dir, out_dir)
    refunded = get_refunded_order_ids(books)
    labelled = with_match_flag(
        build_order_features(books), refunded, "id", "refunded", skewed=False
    )
    hasher = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    orders = hasher.transform(stage(labelled))
    is_train = col("date_order") < start_of_day(train_before)

    model_path = books.output.fresh_path("models/refund_risk")
    _fit_model(orders.filter(is_train), hasher).save(model_path)
    scores = LogisticRegressionModel.load(model_path).transform(
        orders.filter(~is_train)
    )
    risk = F.round(vector_to_array("probability")[1], 4)
    scores = scores.select(col("id").alias("order_id"), "refunded", risk.alias("risk"))
    books.commit({"refund_risk": Replace(scores)}, {MODEL_MARKER: model_path})
    return books["refund_risk"]


def build_order_features(books: Books) -> DataFrame:
    """Return `(id, date_order, traits)`, where `traits` lists feature tokens such as `team=2`."""
    categories = books["products"].selectExpr("id AS product_id", "category")
    line_value = col("product_uom_qty").cast("double") * col("price_unit")
    bucket = when(
        col("category").isNotNull(), pmod(F.hash("category"), _CATEGORY_BUCKETS)
    )
    baskets = (
        books["order_lines"]
        .join(categories, "product_id", "left")
        .groupBy(col("order_id").alias("id"))
        .agg(
            collect_set(concat(lit("category="), bucket)).alias("categories"),
            F.max(struct(line_value, "product_id", "category")).alias("main"),
            F.sum(line_value).alias("value"),
            F.sum("product_uom_qty").alias("units"),
            F.max("discount").alias("discount"),
        )
    )

    def log2_bucket(column: str) -> Column:
        return floor(log2(F.abs(column) + 1))

    features = {
        "channel": lower(trim("channel")),
        "team": col("team_id"),
        "weekday": dayofweek("date_order"),
        "value": log2_bucket("value"),
        "units": log2_bucket("units"),
        "discounted": col("discount") > 0,
        "main_category": col("main.category"),
        "main_product": col("main.product_id"),
    }
    tokens = array(
        *(concat_ws("=", lit(k), v.cast("string")) for k, v in features.items())
    )
    return (
        books["sale_orders"]
        .join(baskets, "id", "left")
        .withColumn("traits", concat(tokens, coalesce("categories", array())))
        .select("id", "date_order", "traits")
    )


def _fit_model(train_df: DataFrame, hasher: HashingTF) -> LogisticRegressionModel:
    """Fit the model, adding one featureless row per class so it fits even without any refunds."""
    dummy_df = train_df.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 1 AS refunded", "CAST(array() AS array<string>) AS traits"
    )
    examples = train_df.unionByName(
        hasher.transform(dummy_df), allowMissingColumns=True
    ).select("features", col("refunded").cast("double").alias("label"))
    estimator = LogisticRegression(
        regParam=_PRIOR_PRECISION / examples.count(),
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    )
    return estimator.fit(examples)
