"""Change of feature distributions over time, from stored quantile sketches.

Each symbol and month is summarised once, by one mergeable sketch per feature. Quartiles of any range
of months, of one symbol or of all, come from merged sketches and never from the rows again, so a new
month costs only its own rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCURACY = 1000      # sketch size; ranks are then within about 0.3% of the number of values
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def monthly_sketches(rows: DataFrame, features: list[str]) -> DataFrame:
    """One row per symbol and calendar month (its first day) with a quantile sketch per feature."""
    month = F.trunc("trade_date", "month").alias("month")
    return rows.groupBy("symbol", month).agg(
        *[F.kll_sketch_agg_double(F.col(c).cast("double"), ACCURACY).alias(c) for c in features])


def _by_feature(sketches: DataFrame, features: list[str], *keys: str) -> DataFrame:
    """Sketches merged over all rows with equal ``keys``, one row per feature."""
    merged = sketches.groupBy(*keys).agg(*[F.kll_merge_agg_double(c, ACCURACY).alias(c) for c in features])
    return merged.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("sketch")) for c in features])))


def _described(suffix: str = "") -> list:
    """Number of values and quartiles of the column ``sketch``; NULL quartiles where it holds no value."""
    n = F.kll_sketch_get_n_double("sketch")
    return [n.alias(f"n{suffix}")] + [
        F.when(n > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q))).alias(f"{name}{suffix}")
        for name, q in QUARTILES.items()]


def range_quartiles(sketches: DataFrame, features: list[str], first: dt.date, last: dt.date, *keys: str) -> DataFrame:
    """Quartiles of every feature over the months from ``first`` to ``last``, per ``keys`` (such as ``symbol``)."""
    return _by_feature(sketches.filter(F.col("month").between(first, last)), features, *keys).select(
        *keys, "feature", *_described())


def feature_drift(sketches: DataFrame, features: list[str], span: int = 12) -> DataFrame:
    """Each feature's quartiles in a month beside those of the ``span`` months before it.

    ``shift`` is the move of the median in units of the earlier interquartile range. Months without
    rows, or without any in the months before, are left out.
    """
    months = _by_feature(sketches, features, "month")
    later = F.explode(F.sequence(F.lit(1), F.lit(span)))
    before = months.select("month", "feature", "sketch", later.alias("_later")).groupBy(
        F.add_months("month", F.col("_later")).alias("month"), "feature").agg(
        F.kll_merge_agg_double("sketch", ACCURACY).alias("sketch")).select("month", "feature", *_described("_before"))
    both = months.select("month", "feature", *_described()).join(before, ["month", "feature"])
    spread = F.nullif(F.col("p75_before") - F.col("p25_before"), F.lit(0.0))
    return both.select("month", "feature", "n", "n_before", *QUARTILES, *[f"{q}_before" for q in QUARTILES],
                       ((F.col("p50") - F.col("p50_before")) / spread).alias("shift"))
