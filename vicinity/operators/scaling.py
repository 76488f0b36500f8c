"""Min-max scaling with statistics fitted on training rows only, optionally per group (fold)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ..functions.vectors import UNROLL_LIMIT


def fit_minmax(train: DataFrame, dims: int, by: Sequence[str] = (), features_col: str = "features") -> DataFrame:
    """One row per group: ``lo`` and ``hi`` arrays of each position's minimum and maximum.

    All positions are folded into one aggregate (partial aggregation runs before
    the shuffle), so a fit is a single pass over the training rows.
    """
    f = F.col(features_col)
    if dims > UNROLL_LIMIT:
        return _fit_minmax_long_form(train, dims, by, f)
    aggs = [F.min(f[i]).alias(f"_lo{i}") for i in range(dims)]
    aggs += [F.max(f[i]).alias(f"_hi{i}") for i in range(dims)]
    grouped = train.groupBy(*by).agg(*aggs, F.count(F.lit(1)).alias("n_rows"))
    return grouped.select(
        *by,
        F.array(*[F.col(f"_lo{i}") for i in range(dims)]).alias("lo"),
        F.array(*[F.col(f"_hi{i}") for i in range(dims)]).alias("hi"),
        "n_rows",
    )


def _fit_minmax_long_form(train: DataFrame, dims: int, by: Sequence[str], f: Column) -> DataFrame:
    """Wide vectors: one (position, value) row per element, min/max per position.

    The per-position aggregate is combined map-side, so the shuffle carries at
    most ``dims`` rows per group and task; the packed arrays are ``dims`` long.
    """
    keys = list(by) or ["_all"]
    base = train if by else train.withColumn("_all", F.lit(0))
    per_pos = (
        base.select(*keys, F.posexplode(f).alias("_pos", "_x"))
        .groupBy(*keys, "_pos")
        .agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    )
    packed = per_pos.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("_pos", "_lo", "_hi"))).alias("_s"))
    counts = base.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    out = counts.join(packed, on=keys, how="left").select(
        *keys,
        F.transform("_s", lambda s: s["_lo"]).alias("lo"),
        F.transform("_s", lambda s: s["_hi"]).alias("hi"),
        "n_rows",
    )
    return out if by else out.drop("_all")


def minmax_long(stats: DataFrame, dims: int, by: Sequence[str] = ()) -> DataFrame:
    """The fitted statistics as one row per (group, pos): pos, lo, hi."""
    return stats.select(*by, F.posexplode(F.arrays_zip("lo", "hi")).alias("pos", "_s")).select(
        *by, F.col("pos").cast("int").alias("pos"), F.col("_s.lo").alias("lo"), F.col("_s.hi").alias("hi")
    )


def _scaled(features: Column, lo: Column, hi: Column, dims: int) -> Column:
    if dims > UNROLL_LIMIT:
        return F.transform(
            features,
            lambda x, i: F.when(F.element_at(hi, i + 1) == F.element_at(lo, i + 1), F.lit(0.0)).otherwise(
                (x - F.element_at(lo, i + 1)) / (F.element_at(hi, i + 1) - F.element_at(lo, i + 1))
            ),
        )
    parts = []
    for i in range(dims):
        span = hi[i] - lo[i]
        parts.append(F.when(span == 0, F.lit(0.0)).otherwise((features[i] - lo[i]) / span))
    return F.array(*parts)


def fitted_row(stats: DataFrame) -> Row:
    """The single row of statistics fitted without groups; an error when there was no training row."""
    row = stats.first()
    if row is None or row["n_rows"] == 0:
        raise ValueError("min-max scaling needs at least one training row")
    return row


def apply_minmax(
    df: DataFrame, stats: DataFrame | Row, dims: int, by: Sequence[str] = (), features_col: str = "features"
) -> DataFrame:
    """Replace each feature x_i by (x_i - lo_i) / (hi_i - lo_i), or 0.0 where hi_i = lo_i; no clipping.

    Without groups the statistics are one small row (2 x dims doubles), inlined as
    constants; pass the row of :func:`fitted_row` to scale several tables by one fit. With groups they are one row per group, joined by
    a broadcast whose size is bounded by the number of groups.
    """
    if not by:
        row = stats if isinstance(stats, Row) else fitted_row(stats)
        lo = F.array(*[F.lit(float(v)) for v in row["lo"]])
        hi = F.array(*[F.lit(float(v)) for v in row["hi"]])
        return df.withColumn(features_col, _scaled(F.col(features_col), lo, hi, dims))
    joined = df.join(F.broadcast(stats.select(*by, "lo", "hi")), on=list(by), how="inner")
    return joined.withColumn(features_col, _scaled(F.col(features_col), F.col("lo"), F.col("hi"), dims)).drop(
        "lo", "hi"
    )
