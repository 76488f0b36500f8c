"""Customer jobs: market segment from balance and order features on very different scales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import written
from .common import Holdout, holdout, public_report, read_table

DIMS = 3
K = 5


def order_features(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """c_custkey, features = [c_acctbal, order total, order count] per customer with a balance.

    Orders are aggregated per customer first (partial aggregation before the
    shuffle keeps a customer with very many orders cheap), then joined. Totals
    are summed as decimals, so the result does not depend on the order of
    addition.
    """
    per_cust = orders.groupBy(F.col("o_custkey").alias("c_custkey")).agg(
        F.sum(F.col("o_totalprice").cast("decimal(38,10)")).alias("_total"), F.count(F.lit(1)).alias("_n")
    )
    cust = customers.where(F.col("c_acctbal").isNotNull())
    joined = cust.join(per_cust, on="c_custkey", how="left")
    return joined.select(
        "c_custkey",
        F.array(
            F.col("c_acctbal").cast("double"),
            F.coalesce(F.col("_total").cast("double"), F.lit(0.0)),
            F.coalesce(F.col("_n"), F.lit(0)).cast("double"),
        ).alias("features"),
        "c_mktsegment",
    )


def customer_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: account balance, total order value and order count."""
    feats = order_features(read_table(spark, data_dir, "customer"), read_table(spark, data_dir, "orders"))
    return feats.select("c_custkey", "features")


def segment_run(spark: SparkSession, data_dir: str) -> Holdout:
    """The hold-out experiment on market segments."""
    feats = order_features(read_table(spark, data_dir, "customer"), read_table(spark, data_dir, "orders"))
    rows = feats.where(F.col("c_mktsegment").isNotNull()).select(
        F.col("c_custkey").alias("id"), "features", F.col("c_mktsegment").alias("label")
    )
    return holdout(written(rows, "segments"), DIMS, k=K)


def customer_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out 5-NN prediction of the market segment, scored per segment."""
    return public_report(segment_run(spark, data_dir).report)
