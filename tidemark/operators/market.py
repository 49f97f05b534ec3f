"""Intraday prices and trading: candles against daily bars, price moves after news, portfolio value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import ordering_key, present
from tidemark.operators import bars as bar
from tidemark.operators.evaluation import latest_forecasts

COMPARED = ["open", "high", "low", "close", "volume"]
DAY_MICROS = 86_400_000_000


def clean_candles(raw: DataFrame) -> DataFrame:
    """The latest delivery of each ``(symbol, candle_start)``, by the rules of daily bars."""
    rows = bar.clean_bars(raw.withColumnRenamed("candle_start", "trade_date"))
    return rows.withColumnRenamed("trade_date", "candle_start")


def candle_days(candles: DataFrame) -> DataFrame:
    """Daily bars built from clean candles, with the number of candles in each."""
    start = F.col("candle_start")
    return candles.groupBy("symbol", F.to_date(start).alias("trade_date")).agg(
        F.count(F.lit(1)).alias("candles"), F.min_by("open", start).alias("open"), F.max("high").alias("high"),
        F.min("low").alias("low"), F.max_by("close", start).alias("close"), F.sum("volume").alias("volume"))


def candle_bar_reconciliation(candles: DataFrame, bars: DataFrame) -> DataFrame:
    """Daily bars rebuilt from clean ``candles`` beside the clean ``bars``, and where they differ.

    Bars count from the first to the last day that has a candle of any symbol.
    """
    days = candle_days(candles)
    covered = days.agg(F.min("trade_date").alias("_from"), F.max("trade_date").alias("_to"), F.lit(1).alias("_one"))
    bars = bars.select("symbol", "trade_date", F.struct(*COMPARED).alias("_bar"), F.lit(1).alias("_one"))
    bars = bars.join(F.broadcast(covered), "_one").filter(F.col("trade_date").between(F.col("_from"), F.col("_to")))
    both = days.join(bars.select("symbol", "trade_date", "_bar"), ["symbol", "trade_date"], "full_outer")
    differs = F.array_compact(F.array(*[F.when(F.col(c) != F.col(f"_bar.{c}"), F.lit(c)) for c in COMPARED]))
    status = (F.when(F.col("candles").isNull(), "no_candles").when(F.col("_bar").isNull(), "no_bar")
              .when(F.size("differs") == 0, "match").otherwise("mismatch"))
    return both.withColumn("differs", differs).select(
        "symbol", "trade_date", F.coalesce("candles", F.lit(0).cast("long")).alias("candles"), *COMPARED, "differs",
        status.alias("status"))


def _price_calendar(candles: DataFrame) -> DataFrame:
    """One row per symbol and calendar day with the prices around it, in time order.

    ``_prices`` holds the day's opening prices between the last one before the day and the first
    one after it, so a moment in the day finds its neighbours in that row alone.
    """
    latest = candles.groupBy("symbol", "candle_start").agg(
        F.max_by("open", F.struct("loaded_at", ordering_key("open"))).alias("price"))
    days = latest.filter(present("price") & (F.col("price") > 0)).groupBy(
        "symbol", F.to_date("candle_start").alias("_day")).agg(
        F.array_sort(F.collect_list(F.struct("candle_start", "price"))).alias("_own"))
    w = Window.partitionBy("symbol").orderBy("_day")
    days = days.withColumns({"_next": F.lead("_day").over(w), "_before": F.lag(F.element_at("_own", -1)).over(w),
                             "_after": F.lead(F.element_at("_own", 1)).over(w)})
    until = F.coalesce(F.date_sub("_next", 1), F.col("_day"))
    return days.select("symbol", F.explode(F.sequence("_day", until)).alias("_day"), F.array_compact(
        F.concat(F.array("_before"), F.col("_own"), F.array("_after"))).alias("_prices"))


def news_price_reaction(scored: DataFrame, candles: DataFrame, horizon: int = 60) -> DataFrame:
    """Price change from each scored article's publication to ``horizon`` minutes later.

    ``scored`` carries ``published_at``. Articles meet the price calendar by symbol and day, so a
    symbol with much news is spread over its days. Articles without a price on both sides are left out.
    """
    calendar = _price_calendar(candles)
    at = F.col("published_at")
    rows = scored.filter(F.col("label").isNotNull()).select(
        "article_id", "symbol", "published_at", "label", "polarity", F.to_date(at).alias("_day"),
        (at + F.make_dt_interval(mins=F.lit(horizon))).alias("_later"))
    earlier = F.filter("_prices", lambda p: p["candle_start"] <= F.col("published_at"))
    later = F.filter("_prices", lambda p: p["candle_start"] >= F.col("_later"))
    rows = rows.join(calendar, ["symbol", "_day"]).withColumn(
        "price_before", F.try_element_at(earlier, F.lit(-1))["price"])
    rows = rows.drop("_prices").withColumn("_day", F.to_date("_later")).join(calendar, ["symbol", "_day"])
    rows = rows.withColumn("price_after", F.try_element_at(later, F.lit(1))["price"]).filter(
        F.col("price_before").isNotNull() & F.col("price_after").isNotNull())
    return rows.select("article_id", "symbol", "published_at", "label", "polarity", "price_before", "price_after",
                       (F.col("price_after") / F.col("price_before") - 1).alias("reaction"))


def backtest_forecasts(forecasts: DataFrame, bars: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Daily value of a portfolio that holds what each variant expects to rise, against holding all.

    Only forecasts issued by the end of their target date (UTC) can be traded. A position opens at
    that day's close and ends at the next one.
    """
    in_time = F.unix_micros("scored_at") < (F.unix_date("target_date").cast("long") + 1) * DAY_MICROS
    issued = latest_forecasts(forecasts.filter(F.coalesce(in_time, F.lit(True)))).filter(present("prob_up"))
    following = F.lead("close").over(Window.partitionBy("symbol").orderBy("trade_date"))
    moves = bars.select("symbol", F.col("trade_date").alias("target_date"), (following / F.col("close") - 1).alias("_r"))
    held = F.col("prob_up") > threshold
    days = issued.join(moves.filter(F.col("_r").isNotNull()), ["symbol", "target_date"]).groupBy(
        "variant", "target_date").agg(
        F.count(F.lit(1)).alias("symbols"), F.count_if(held).alias("positions"),
        F.coalesce(F.avg(F.when(held, F.col("_r"))), F.lit(0.0)).alias("strategy_return"),
        F.avg("_r").alias("market_return"))
    so_far = Window.partitionBy("variant").orderBy("target_date").rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumns({f"{k}_value": F.product(1 + F.col(f"{k}_return")).over(so_far) for k in ("strategy", "market")})
    peak = F.greatest(F.max("strategy_value").over(so_far), F.lit(1.0))
    return days.withColumn("drawdown", F.col("strategy_value") / peak - 1)


def news_event_study(sentiment: DataFrame, returns: DataFrame, strength: float = 0.5, reach: int = 5) -> DataFrame:
    """Mean market-adjusted return from ``reach`` bars before to ``reach`` bars after days of strong news.

    A day is an event if its mean polarity is at least ``strength`` (positive) or at most minus that
    (negative). It belongs to its symbol's first bar on or after the day. A bar's abnormal return is
    its log return minus the mean of all symbols on that date.
    """
    polarity = F.round("avg_polarity", 12)
    events = sentiment.select("symbol", F.col("day").alias("trade_date"), (polarity >= strength).cast("int").alias("positive"),
                              (polarity <= -strength).cast("int").alias("negative")).filter("positive + negative > 0")
    market = returns.groupBy("trade_date").agg(F.avg("log_return").alias("_market"))
    bars = returns.join(market, "trade_date").select(
        "symbol", "trade_date", F.lit(True).alias("_bar"), (F.col("log_return") - F.col("_market")).alias("_abnormal"))
    # events sort before the bar of their own day, so each bar closes the events since the last one
    by_date = Window.partitionBy("symbol").orderBy("trade_date", F.col("_bar").asc_nulls_first())
    so_far = by_date.rowsBetween(Window.unboundedPreceding, 0)
    days = ["positive", "negative"]
    rows = bars.unionByName(events, allowMissingColumns=True).withColumns({d: F.sum(d).over(so_far) for d in days}).filter("_bar")
    offsets = range(-reach, reach + 1)
    rows = rows.select(*[(F.coalesce(d, F.lit(0)) - F.coalesce(F.lag(d).over(by_date), F.lit(0))).alias(d) for d in days], F.array(*[
        F.struct(F.lit(k).alias("offset"), F.lead("_abnormal", k).over(by_date).alias("_abnormal")) for k in offsets]).alias("_around"))
    each = rows.filter("positive + negative > 0").select(*days, F.inline("_around")).filter(F.col("_abnormal").isNotNull())
    sums = each.groupBy("offset").agg(*[F.sum(d).alias(d) for d in days], *[
        F.sum(F.col(d) * F.col("_abnormal")).alias(f"_{d}") for d in days])
    grid = returns.sparkSession.range(-reach, reach + 1).select(F.col("id").cast("int").alias("offset"))
    table = grid.join(sums, "offset", "left").select("offset", F.inline(F.array(*[F.struct(
        F.lit(d).alias("direction"), F.coalesce(d, F.lit(0)).cast("long").alias("events"),
        (F.col(f"_{d}") / F.nullif(F.col(d), F.lit(0))).alias("mean_abnormal")) for d in days])))
    running = Window.partitionBy("direction").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    return table.select("direction", "offset", "events", "mean_abnormal",
                        F.sum(F.coalesce("mean_abnormal", F.lit(0.0))).over(running).alias("cumulative"))
