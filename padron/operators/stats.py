"""Descriptive statistics: profiles with exact medians and index quartiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from padron.functions.columns import rnd


def _cumulative_histogram(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Counts per (group, value) with the running count in ascending order.

    The scan is reduced to one row per distinct value before the shuffle, and
    the running sum is taken over that histogram, not over the rows.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*by).orderBy(F.col(value).asc())
    return hist.select(
        *by,
        value,
        "_c",
        F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"),
        F.sum("_c").over(Window.partitionBy(*by)).alias("_n"),
        (
            F.sum(F.col(value).cast("double") * F.col("_c")).over(Window.partitionBy(*by))
            / F.sum("_c").over(Window.partitionBy(*by))
        ).alias("_mean"),
    )


def _at_index(index0, value: str):
    """Smallest value whose running count exceeds the 0-based ``index0``."""
    return F.min(F.when(F.col("_cum") > index0, F.col(value)))


def index_quantiles(
    df: DataFrame, value: str, probs: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Quantiles read at a sorted index: ``x[floor(n * q)]`` with 0-based ``x``.

    This is neither ``percentile`` (interpolated) nor ``percentile_disc``; it is
    what reports built from a sorted list use.  One row per group.
    """
    hist = _cumulative_histogram(df, value, by)
    return hist.groupBy(*by).agg(
        *[_at_index(F.floor(F.col("_n") * q), value).alias(name) for name, q in probs.items()]
    )


def profile(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Descriptive profile of a numeric column over its non-NULL values.

    Columns: ``n``; ``promedio`` (r2 mean); ``mediana`` (r2 exact median, the
    mean of the two middle values for even n); ``maximo``, ``minimo``,
    ``rango``; ``desviacion`` and ``varianza`` (r2 population deviation and
    variance); ``coef_variacion`` (r2 of 100 * deviation / mean from unrounded
    values); ``q1``, ``q3`` (index quartiles) and ``iqr``.  Everything is
    computed from the value histogram, so the rows are shuffled only as one
    row per distinct value; the variance is the exact two-pass sum of squared
    deviations from the mean.  Without ``by`` the result is exactly one row,
    with ``n = 0`` and NULLs on empty input.
    """
    hist = _cumulative_histogram(df, value, by)
    v = F.col(value).cast("double")
    n = F.sum("_c")
    mean = F.sum(v * F.col("_c")) / n
    var = F.sum(F.col("_c") * F.pow(v - F.col("_mean"), 2)) / n
    half_lo = F.floor((F.col("_n") - 1) / 2)
    half_hi = F.floor(F.col("_n") / 2)
    agg = hist.groupBy(*by).agg(
        F.coalesce(n, F.lit(0)).cast("long").alias("n"),
        mean.alias("_m"),
        var.alias("_v"),
        ((_at_index(half_lo, value) + _at_index(half_hi, value)) / 2.0).alias("_med"),
        F.max(v).alias("maximo"),
        F.min(v).alias("minimo"),
        _at_index(F.floor(F.col("_n") * 0.25), value).cast("double").alias("q1"),
        _at_index(F.floor(F.col("_n") * 0.75), value).cast("double").alias("q3"),
    )
    sd = F.sqrt(F.col("_v"))
    return agg.select(
        *by,
        "n",
        rnd(F.col("_m"), 2).alias("promedio"),
        rnd(F.col("_med").cast("double"), 2).alias("mediana"),
        "maximo",
        "minimo",
        (F.col("maximo") - F.col("minimo")).alias("rango"),
        rnd(sd, 2).alias("desviacion"),
        rnd(F.col("_v"), 2).alias("varianza"),
        rnd(F.try_divide(100.0 * sd, F.col("_m")), 2).alias("coef_variacion"),
        "q1",
        "q3",
        (F.col("q3") - F.col("q1")).alias("iqr"),
    )
