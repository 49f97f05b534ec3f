"""Curation of delivered daily bars: latest delivery per key, validation and quarantine.

Deliveries of a ``(symbol, trade_date)`` repeat (exact copies and later corrections). The latest
delivery is the one with the greatest ``loaded_at``; ties go to the greater close, then the
greater volume, NULL and NaN counting lowest. Resolution is one aggregate (``max_by`` over an
ordering struct). Deliveries are shuffled by symbol once: the aggregate by (symbol, trade_date),
the per-symbol indicator windows and the symbol-partitioned writes downstream all reuse that
partitioning. A symbol's deliveries are bounded by its trading days times a few redeliveries, so
no symbol can outgrow a task; repeats are a few percent, so a map-side partial aggregate would
save little.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import ordering_key, present

KEY = ["symbol", "trade_date"]
PRICES = ["open", "high", "low", "close"]
BAR_COLUMNS = ["symbol", "trade_date", "open", "high", "low", "close", "volume", "loaded_at"]
CURATED_COLUMNS = BAR_COLUMNS + ["deliveries"]


def delivery_order(df: DataFrame | None = None) -> Column:
    """Sort key of a bar delivery: later ``loaded_at`` wins, then close, volume and the rest."""
    vol = F.col("volume")
    return F.struct(
        F.col("loaded_at").alias("t"),
        ordering_key("close").alias("c"),
        F.struct(vol.isNotNull().cast("int").alias("p"), F.coalesce(vol, F.lit(0)).alias("v")).alias("vol"),
        ordering_key("open").alias("o"),
        ordering_key("high").alias("h"),
        ordering_key("low").alias("l"),
    )


def bar_reason() -> Column:
    """Validation outcome of a bar: the first failing rule, or 'valid'."""
    missing = None
    nonpositive = None
    for c in PRICES:
        m = ~present(c)
        missing = m if missing is None else (missing | m)
        n = F.col(c) <= 0
        nonpositive = n if nonpositive is None else (nonpositive | n)
    return (
        F.when(missing, F.lit("missing_price"))
        .when(nonpositive, F.lit("nonpositive_price"))
        .when(F.col("volume").isNull() | (F.col("volume") < 0), F.lit("bad_volume"))
        .otherwise(F.lit("valid"))
    )


def latest_deliveries(deliveries: DataFrame, count_col: str = "deliveries") -> DataFrame:
    """One row per ``(symbol, trade_date)``: its latest delivery, the delivery count and a reason.

    ``deliveries`` may already carry a ``deliveries`` count per row (a curated snapshot being
    merged with a new batch); rows without one count once.
    """
    has_count = count_col in deliveries.columns
    weight = F.col(count_col) if has_count else F.lit(1).cast("long")
    row = F.struct(*[F.col(c) for c in BAR_COLUMNS[2:]])
    latest = (
        deliveries.filter(F.col("symbol").isNotNull() & F.col("trade_date").isNotNull())
        .repartition("symbol")
        .groupBy(*KEY)
        .agg(F.max_by(row, delivery_order()).alias("r"), F.sum(weight).alias(count_col))
        .select(*KEY, "r.*", count_col)
    )
    return latest.withColumn("reason", bar_reason())


def clean_bars(raw: DataFrame) -> DataFrame:
    """The curated bars: one row per key whose latest delivery is valid."""
    return latest_deliveries(raw).filter(F.col("reason") == "valid").select(*CURATED_COLUMNS)


def quarantined_bars(raw: DataFrame) -> DataFrame:
    """Keys whose latest delivery is invalid, with that delivery and the reason."""
    return latest_deliveries(raw).filter(F.col("reason") != "valid").select(*CURATED_COLUMNS, "reason")


def load_history(deliveries: DataFrame) -> DataFrame:
    """What each load did to the curated bars; a load is all rows that landed on one UTC day.

    One row per load: ``deliveries`` (its rows), the keys it ``added``, ``replaced`` (other prices or
    volume) and ``removed``, and what stands after it: ``bars``, their ``symbols`` and the ``quarantined``
    keys. All loads are settled in one pass: a key changes only with the loads that deliver it, so its
    state is compared with the one that the load before left.
    """
    utc = F.timestamp_add("microsecond", F.unix_micros("loaded_at"), F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"))
    rows = deliveries.withColumn("load_date", utc.cast("date"))
    keyed = rows.filter(F.col("symbol").isNotNull() & F.col("trade_date").isNotNull())
    values = [*PRICES, "volume"]
    states = keyed.groupBy(*KEY, "load_date").agg(F.max_by(F.struct(*values), delivery_order()).alias("r")).select(
        *KEY, "load_date", "r.*").withColumn("valid", bar_reason() == "valid")
    one_key = Window.partitionBy(*KEY).orderBy("load_date")
    states = states.select("symbol", "load_date", "valid", F.struct(*values).alias("now"), F.lag("valid").over(one_key).alias("was"),
                           F.lag(F.struct(*values)).over(one_key).alias("before"))
    now, was = F.col("valid"), F.coalesce("was", F.lit(False))
    held = F.coalesce(~F.col("was"), F.lit(False))
    by_symbol = states.groupBy("symbol", "load_date").agg(
        F.count_if(now & ~was).alias("added"), F.count_if(~now & was).alias("removed"),
        F.count_if(now & was & (F.col("now") != F.col("before"))).alias("replaced"),
        (F.count_if(~now & ~held) - F.count_if(now & held)).alias("quarantined"))
    one_symbol = Window.partitionBy("symbol").orderBy("load_date")
    bars = F.sum(F.col("added") - F.col("removed")).over(one_symbol)
    by_symbol = by_symbol.withColumn("there", (bars > 0).cast("int"))
    by_symbol = by_symbol.withColumn("symbols", F.col("there") - F.coalesce(F.lag("there").over(one_symbol), F.lit(0)))
    changes = by_symbol.groupBy("load_date").agg(*(F.sum(c).alias(c) for c in (
        "added", "replaced", "removed", "symbols", "quarantined")))
    loads = rows.groupBy("load_date").agg(F.count(F.lit(1)).alias("deliveries")).join(changes, "load_date", "left").na.fill(0)
    so_far = Window.orderBy("load_date")  # one row per day of deliveries
    return loads.select(
        "load_date", "deliveries", "added", "replaced", "removed", F.sum(F.col("added") - F.col("removed")).over(so_far).alias("bars"),
        F.sum("symbols").over(so_far).alias("symbols"), F.sum("quarantined").over(so_far).alias("quarantined"))
