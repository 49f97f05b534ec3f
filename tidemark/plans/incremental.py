"""Incremental maintenance of curated tables: batch merges, feature extension, daily refresh.

Curated state is kept as committed snapshots, one folder per applied batch (see
``tidemark.sources.snapshots``). Applying a batch reads the latest committed snapshot before it,
merges the batch with the same latest-delivery rule as a full rebuild (counts add up), and
writes a complete new snapshot; a batch whose snapshot is already committed is skipped, and an
interrupted write is simply redone. The result of a merge therefore equals a full rebuild over
all rows, and repeating or restarting a merge changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import articles as art
from tidemark.operators import bars as bar
from tidemark.operators import indicators as ind
from tidemark.operators import profile as prof
from tidemark.operators import sentiment as sen
from tidemark.functions.columns import div, roll
from tidemark.functions.recurrence import ema_columns
from tidemark.session import run_dir, store
from tidemark.sources import tables
from tidemark.sources.curated import read_by_symbol, refresh_by_symbol, write_clustered
from tidemark.sources.snapshots import committed_attempt, committed_snapshots, list_children, write_once

UTC = dt.timezone.utc
DEFAULT_CUTOFF = dt.datetime(2021, 1, 1, tzinfo=UTC)
DEFAULT_REPAIR_CUTOFF = dt.datetime(2023, 1, 1, tzinfo=UTC)
DEFAULT_FEATURE_CUTOFF = dt.date(2023, 1, 1)


def _root(spark, out, name):
    return out.rstrip("/") if out else run_dir(spark, name)


def _snapshot(root: str, batch_id: str) -> str:
    return f"{root}/batch={batch_id}"


def _apply_batch(spark: SparkSession, root: str, batch_id: str, batch: DataFrame, merge) -> str:
    """Merge ``batch`` into the snapshot applied last, whatever its id; returns the newest snapshot.

    A batch that a snapshot already holds is not merged again.
    """
    path = _snapshot(root, batch_id)
    applied = {b: committed_attempt(spark, _snapshot(root, b)) for b in committed_snapshots(spark, root)}
    last = max(applied.values(), key=lambda p: p.rpartition("/")[2], default=None)
    if batch_id in applied:
        return last
    base = spark.read.parquet(last) if last else None
    return write_once(spark, path, lambda target: merge(base, batch).write.mode("errorifexists").parquet(target))


# ---- bars ---------------------------------------------------------------------------------------

def _merge_bars(base: DataFrame | None, batch: DataFrame) -> DataFrame:
    rows = batch.select(*bar.BAR_COLUMNS, F.lit(1).cast("long").alias("deliveries"))
    if base is not None:
        rows = base.select(*bar.CURATED_COLUMNS).unionByName(rows)
    return bar.latest_deliveries(rows).select(*bar.CURATED_COLUMNS, "reason")


def apply_bar_batch(spark: SparkSession, root: str, batch_id: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of bar deliveries; returns the full state (valid and quarantined keys)."""
    return spark.read.parquet(_apply_batch(spark, root, batch_id, batch, _merge_bars))


def upsert_daily_bars(spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                      out: str | None = None) -> DataFrame:
    """Curate deliveries loaded before ``cutoff``, then merge the later ones as a second batch.

    Returns the curated bars after the merge; quarantined keys stay in the state with a reason.
    """
    root = f"{_root(spark, out, 'upsert_daily_bars')}/cutoff={cutoff:%Y%m%dT%H%M%S}"
    raw = tables.read_daily_bars(spark, folder)
    c = F.lit(cutoff)
    apply_bar_batch(spark, root, "0000-initial", raw.filter(F.col("loaded_at") < c))
    state = apply_bar_batch(spark, root, "0001-later", raw.filter(F.col("loaded_at") >= c))
    return state.filter(F.col("reason") == "valid").select(*bar.CURATED_COLUMNS)


# ---- article scores -----------------------------------------------------------------------------

def _merge_scores(base: DataFrame | None, batch: DataFrame) -> DataFrame:
    rows = batch.select("article_id", "model", "label", "confidence", "scored_at",
                        F.lit(1).cast("long").alias("scores"))
    if base is not None:
        rows = base.select(*art.SCORE_COLUMNS).unionByName(rows)
    return art.latest_scores(rows).select(*art.SCORE_COLUMNS)


def upsert_article_scores(spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                          out: str | None = None) -> DataFrame:
    """Curated per-article scores: outputs before ``cutoff`` first, then the later batch merged."""
    root = f"{_root(spark, out, 'upsert_article_scores')}/cutoff={cutoff:%Y%m%dT%H%M%S}"
    raw = tables.read_article_scores(spark, folder)
    c = F.lit(cutoff)
    _apply_batch(spark, root, "0000-initial", raw.filter(F.col("scored_at") < c), _merge_scores)
    path = _apply_batch(spark, root, "0001-later", raw.filter(F.col("scored_at") >= c),
                        _merge_scores)
    return spark.read.parquet(path).select(*art.SCORE_COLUMNS)


# ---- price features -----------------------------------------------------------------------------

CONTEXT_ROWS = 40   # bars kept before the cut-off: covers the longest lookback (21 closes)
EMA_STATE = [("close", 10, "ema_10"), ("close", 20, "ema_20"), ("close", 12, "_ema_12"), ("close", 26, "_ema_26")]


def feature_state(clean: DataFrame) -> DataFrame:
    """Per symbol: the last ``CONTEXT_ROWS`` clean bars with their row position and EMA values.

    This is everything a later extension needs: the bars for rolling windows and the
    recurrence values at the symbol's last bar.
    """
    df = ind.with_positions(clean.select("symbol", "trade_date", *ind.BAR_VALUES))
    df = ema_columns(df, EMA_STATE, "symbol", "pos")
    df = df.withColumn("macd", F.col("_ema_12") - F.col("_ema_26"))
    df = ema_columns(df, [("macd", 9, "macd_signal")], "symbol", "pos")
    n = F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    df = df.withColumn("_n", n).filter(F.col("pos") >= F.col("_n") - CONTEXT_ROWS)
    return df.select("symbol", "trade_date", *ind.BAR_VALUES, "pos", "_n", "ema_10", "ema_20", "_ema_12",
                     "_ema_26", "macd_signal")


AVERAGES = ["ema_10", "ema_20", "_ema_12", "_ema_26", "macd_signal"]


def resumed_averages(state: DataFrame, new_bars: DataFrame) -> DataFrame:
    """Exponential averages of ``new_bars``, each resumed from its stored value.

    The stored value is entered as a seed row in front of the new bars (``e[0] = seed`` continues
    the recurrence exactly).
    """
    w = Window.partitionBy("symbol").orderBy("trade_date")
    last = state.filter(F.col("pos") == F.col("_n") - 1)
    seeds = last.select("symbol", F.lit(None).cast("date").alias("trade_date"), F.lit(0).alias("pos"),
                        F.col("ema_10").alias("x10"), F.col("ema_20").alias("x20"), F.col("_ema_12").alias("x12"),
                        F.col("_ema_26").alias("x26"), F.col("macd_signal").alias("_sig_seed"))
    newp = new_bars.join(last.select("symbol", F.lit(1).alias("_off")), "symbol", "left")
    newp = newp.withColumn("pos", F.row_number().over(w) - 1 + F.coalesce(F.col("_off"), F.lit(0)))
    newp = newp.select("symbol", "trade_date", "pos", *[F.col("close").alias(x) for x in ("x10", "x20", "x12", "x26")],
                       F.lit(None).cast("double").alias("_sig_seed"))
    e = seeds.unionByName(newp)
    e = ema_columns(e, [("x10", 10, "ema_10"), ("x20", 20, "ema_20"), ("x12", 12, "_ema_12"), ("x26", 26, "_ema_26")],
                    "symbol", "pos")
    e = e.withColumn("macd", F.coalesce(F.col("_sig_seed"), F.col("_ema_12") - F.col("_ema_26")))
    e = ema_columns(e, [("macd", 9, "macd_signal")], "symbol", "pos")
    return e.filter(F.col("trade_date").isNotNull()).select("symbol", "trade_date", *AVERAGES)


def extend_state(state: DataFrame, new_bars: DataFrame) -> DataFrame:
    """The state after ``new_bars``, made from the state before them."""
    bars = ["symbol", "trade_date", *ind.BAR_VALUES]
    new = new_bars.select(*bars).join(resumed_averages(state, new_bars), ["symbol", "trade_date"])
    newest_first = Window.partitionBy("symbol").orderBy(F.desc("trade_date"))
    rows = state.select(*bars, *AVERAGES).unionByName(new).withColumn("_age", F.row_number().over(newest_first))
    n = F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    rows = rows.filter(F.col("_age") <= CONTEXT_ROWS).withColumn("_n", n)
    return rows.select(*bars, (F.col("_n") - F.col("_age")).alias("pos"), "_n", *AVERAGES)


def extend_price_features(stored: DataFrame, state: DataFrame, new_bars: DataFrame) -> DataFrame:
    """The ``stored`` feature rows followed by those of ``new_bars`` (all after the stored history).

    Rolling windows run over the stored context bars plus the new bars; exponential averages
    resume from their stored values. The last stored row of each symbol gets its label from the
    first new bar.
    """
    ctx = state.select("symbol", "trade_date", *ind.BAR_VALUES, F.lit(True).alias("_old"))
    new = new_bars.select("symbol", "trade_date", *ind.BAR_VALUES, F.lit(False).alias("_old"))
    both = ctx.unionByName(new)
    w = Window.partitionBy("symbol").orderBy("trade_date")
    df = ind.add_volume(ind.add_returns(both))
    c = F.col("close")
    delta = F.coalesce(c - F.lag(c).over(w), F.lit(0.0))
    # a context that starts mid-series only skews rows 40 and more bars before the new ones
    g = roll(F.avg, F.greatest(delta, F.lit(0.0)), 14, w)
    lo = roll(F.avg, F.greatest(-delta, F.lit(0.0)), 14, w)
    mid, sd = roll(F.avg, c, 20, w), roll(F.stddev_samp, c, 20, w)
    df = df.withColumns({
        "sma_5": roll(F.avg, c, 5, w), "sma_10": roll(F.avg, c, 10, w), "sma_20": mid,
        "rsi_14": 100 * div(g, g + lo), "_sd20": sd,
    })
    e = resumed_averages(state, new_bars).withColumn("macd", F.col("_ema_12") - F.col("_ema_26"))
    last = state.filter(F.col("pos") == F.col("_n") - 1)
    df = df.join(e, ["symbol", "trade_date"], "left")
    df = df.withColumns({
        "price_to_sma_5": div(c, F.col("sma_5")) - 1,
        "price_to_sma_20": div(c, F.col("sma_20")) - 1,
        "macd_hist": F.col("macd") - F.col("macd_signal"),
        "bollinger_upper": mid + 2 * sd, "bollinger_lower": mid - 2 * sd, "bollinger_mid": mid,
    })
    df = df.withColumns({
        "bollinger_width": div(F.col("bollinger_upper") - F.col("bollinger_lower"), mid),
        "bollinger_position": div(c - F.col("bollinger_lower"), F.col("bollinger_upper") - F.col("bollinger_lower")),
    })
    fresh = df.filter(~F.col("_old")).select(*ind.PRICE_FEATURE_COLUMNS)
    fresh = fresh.filter(ind.complete_rows(fresh))
    # label of each symbol's last stored bar, now that its next bar exists
    last_label = df.filter(F.col("_old")).join(last.select("symbol", "trade_date"), ["symbol", "trade_date"]) \
        .select("symbol", "trade_date", F.col("target").alias("_t"))
    kept = stored.join(last_label, ["symbol", "trade_date"], "left").withColumn(
        "target", F.coalesce(F.col("_t"), F.col("target"))).select(*ind.PRICE_FEATURE_COLUMNS)
    return kept.unionByName(fresh)


def price_features_incremental(spark: SparkSession, folder: str, cutoff: dt.date = DEFAULT_FEATURE_CUTOFF,
                               out: str | None = None) -> DataFrame:
    """Price features of all delivered days, extended from what ``out`` already holds.

    A step appends the days since the step before it and stores the state to resume from. The first
    one covers the days before ``cutoff``; later runs continue from the last step that ends by
    their own cut-off and read only newer bars. Rows whose label is still unknown are kept apart
    (``pending=1``) and pass to the next step, so no file is rewritten. Repeating or restarting a run
    reuses finished steps. Corrections to days already stored need a new ``out`` folder.
    """
    root = _root(spark, out, "price_features_incremental")
    raw = tables.read_daily_bars(spark, folder)

    def bars(start: dt.date | None, end: dt.date) -> DataFrame:
        days = raw.filter(F.col("trade_date") < F.lit(end))
        if start:
            days = days.filter(F.col("trade_date") >= F.lit(start))
        return bar.clean_bars(days).select("symbol", "trade_date", *ind.BAR_VALUES)

    def step(start: dt.date | None, end: dt.date, features: DataFrame, state: DataFrame) -> None:
        rows = features.withColumn("pending", F.col("target").isNull().cast("int"))
        for kind, df, by in (("features", rows, ["pending"]), ("state", state, [])):
            write_once(spark, f"{root}/{kind}/batch={end}_{start}",
                       lambda t: df.write.mode("errorifexists").partitionBy(*by).parquet(t))
        starts[end] = start

    def stored(kind: str, end: dt.date) -> str:
        return committed_attempt(spark, f"{root}/{kind}/batch={end}_{starts[end]}")

    def feature_rows(paths: list[str]) -> DataFrame:
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def parts(end: dt.date, flag: str) -> list[str]:
        path = stored("features", end)
        return [f"{path}/{flag}"] if flag in list_children(spark, path) else []

    schema = ind.price_features(bars(None, cutoff)).select(*ind.PRICE_FEATURE_COLUMNS).schema
    steps = [b.split("_") for b in committed_snapshots(spark, f"{root}/state")]
    starts = {dt.date.fromisoformat(e): None if s == "None" else dt.date.fromisoformat(s) for e, s in steps}
    newest = raw.agg(F.max("trade_date")).first()[0]
    end = max(cutoff, newest + dt.timedelta(1)) if newest else cutoff
    if end not in starts:
        base = max((e for e in starts if e <= cutoff), default=None)
        if base is None:
            base, before = cutoff, bars(None, cutoff)
            step(None, base, ind.price_features(before).select(*ind.PRICE_FEATURE_COLUMNS), feature_state(before))
        if base < end:
            state, new = spark.read.parquet(stored("state", base)), bars(base, end)
            step(base, end, extend_price_features(feature_rows(parts(base, "pending=1")), state, new), extend_state(state, new))
    paths = parts(end, "pending=1")
    while end in starts:
        paths += parts(end, "pending=0")
        end = starts[end]
    return feature_rows(paths)


def repair_price_features(spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_REPAIR_CUTOFF,
                          out: str | None = None) -> DataFrame:
    """Bring a stored price feature table up to date after late and corrected bars anywhere in its history.

    The stored table covers the deliveries before ``cutoff`` and is built on the first run. The batch is
    all later deliveries. A changed bar reaches every later average of its symbol, so the history of each
    symbol in the batch is computed anew and replaces the stored rows; the bars and rows of all other
    symbols are not touched. A stopped or repeated run gives the same table: the manifest of the
    curated table makes a refresh count only when it is complete.
    """
    path = f"{_root(spark, out, 'repair_price_features')}/price_features"
    raw = tables.read_daily_bars(spark, folder)

    def features(deliveries: DataFrame) -> DataFrame:
        return ind.price_features(bar.clean_bars(deliveries)).select(*ind.PRICE_FEATURE_COLUMNS)

    late = F.col("loaded_at") >= F.lit(cutoff)
    if committed_attempt(spark, path) is None:
        refresh_by_symbol(spark, features(raw.filter(~late)), path)
    touched = store(spark, raw.filter(late).select("symbol").distinct(), "touched-symbols")
    history = raw.join(touched, "symbol", "left_semi")
    return refresh_by_symbol(spark, features(history), path, covered=touched)


# ---- daily refresh ------------------------------------------------------------------------------

STAGES = ["bars", "articles", "price_features", "news_features", "merged"]


def latest_delivery_time(spark: SparkSession, folder: str):
    """The greatest loaded_at, ingested_at and scored_at present."""
    parts = [tables.read_daily_bars(spark, folder).agg(F.max("loaded_at").alias("t")),
             tables.read_news_articles(spark, folder).agg(F.max("ingested_at").alias("t")),
             tables.read_article_scores(spark, folder).agg(F.max("scored_at").alias("t"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).agg(F.max("t")).first()[0]


def daily_refresh(spark: SparkSession, folder: str, run_time=None, out: str | None = None) -> DataFrame:
    """Bring curated bars and articles, both feature tables and the merged table up to ``run_time``.

    Only rows delivered at or before ``run_time`` are used. Every stage writes a committed table
    under ``{out}/run=<run_time>/``, clustered by symbol; a stage already committed is reused, so a second run changes
    nothing and a run stopped at any stage resumes from there. Returns the row count per stage.
    """
    root = _root(spark, out, "daily_refresh")
    t = run_time or latest_delivery_time(spark, folder)
    run = f"{root}/run={t:%Y%m%dT%H%M%S%f}"
    tl = F.lit(t)
    paths = {s: f"{run}/{s}" for s in STAGES}

    def stage(name, build):
        df = build()
        paths[name] = write_once(spark, paths[name], lambda t: write_clustered(df, t))
        return read_by_symbol(spark, paths[name], df.schema)

    bars = stage("bars", lambda: bar.clean_bars(
        tables.read_daily_bars(spark, folder).filter(F.col("loaded_at") <= tl)))
    arts = stage("articles", lambda: art.clean_articles(
        tables.read_news_articles(spark, folder).filter(F.col("ingested_at") <= tl)))
    prices = stage("price_features", lambda: ind.price_features(bars.select(*bar.CURATED_COLUMNS)))
    scores = tables.read_article_scores(spark, folder).filter(F.col("scored_at") <= tl)
    news = stage("news_features", lambda: sen.news_features_from_daily(sen.daily_news(arts, scores)))
    merged = stage("merged", lambda: sen.merge_price_news(prices.select(*ind.PRICE_FEATURE_COLUMNS), news))
    out_schema = {"bars": bars.schema, "articles": arts.schema, "price_features": prices.schema,
                  "news_features": news.schema, "merged": merged.schema}
    write_once(spark, f"{run}/merge_summary",
               lambda t: prof.merge_summary(bars, merged).write.mode("errorifexists").parquet(t))
    counts = [read_by_symbol(spark, paths[s], out_schema[s]).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(s).alias("stage"), "rows") for s in STAGES]
    res = counts[0]
    for c in counts[1:]:
        res = res.unionByName(c)
    return res
