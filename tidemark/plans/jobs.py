"""Runnable jobs over a folder of raw delivery tables.

Every job takes ``(spark, folder)`` plus optional parameters and returns a DataFrame. Jobs
whose output is a curated table write it (partitioned by symbol) into a fresh folder under the
session's shared work folder, or into ``out`` when given, and return the table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import articles as art
from tidemark.operators import bars as bar
from tidemark.operators import compare as cmp
from tidemark.operators import dataset as ds
from tidemark.operators import drift
from tidemark.operators import evaluation as ev
from tidemark.operators import indicators as ind
from tidemark.operators import market
from tidemark.operators import models as mdl
from tidemark.operators import profile as prof
from tidemark.operators import report as rep
from tidemark.operators import scoring
from tidemark.operators import sentiment as sen
from tidemark.operators import shared_model as shared
from tidemark.operators import significance as sig
from tidemark.operators import text_classifier as texts
from tidemark.plans import pipeline as pipe
from tidemark.session import materialize, run_dir, store
from tidemark.sources import csv_export, landing, tables
from tidemark.sources.curated import refresh_by_symbol, write_csv_report, write_table

MERGED_NUMERIC = ind.FEATURE_INPUTS + ["target"] + sen.NEWS_FEATURES

VARIANT_WIDTHS = {variant: len(features) for variant, features in ds.VARIANTS.items()}


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out.rstrip("/") if out else run_dir(spark, name)


def _persist_by_symbol(spark: SparkSession, df: DataFrame, path: str, raw: DataFrame) -> DataFrame:
    """Refresh all symbols of the deliveries ``raw`` that ``df`` was made from, also those it has no rows of."""
    return refresh_by_symbol(spark, df, path, covered=raw.select("symbol"))


# ---- curation -------------------------------------------------------------------------------

def ingest_daily_bars(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Curate delivered bars: latest delivery per (symbol, trade_date), valid ones kept.

    Writes ``bars/`` (partitioned by symbol, replacing only the symbols delivered) and
    ``bars_quarantine/`` (invalid latest deliveries with their reason) and returns ``bars``. A second
    run into the same ``out`` moves each bar to the table that its latest delivery belongs to.
    """
    root = _out(spark, out, "ingest_daily_bars")
    raw = tables.read_daily_bars(spark, folder)
    latest = materialize(spark, bar.latest_deliveries(raw))
    _persist_by_symbol(spark, latest.filter(F.col("reason") != "valid").select(*bar.CURATED_COLUMNS, "reason"),
                       f"{root}/bars_quarantine", raw)
    clean = latest.filter(F.col("reason") == "valid").select(*bar.CURATED_COLUMNS)
    return _persist_by_symbol(spark, clean, f"{root}/bars", raw)


def bar_load_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """What each day's load of bar deliveries did to the curated table, to show how the vendor revises history.

    Also brings the curated table and the quarantine up to the last load, as ``ingest_daily_bars`` does.
    """
    root = _out(spark, out, "bar_load_history")
    ingest_daily_bars(spark, folder, root)
    return bar.load_history(tables.read_daily_bars(spark, folder))


def ingest_news_articles(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Curate the news feed: latest delivery per article, valid publication time, article text.

    Writes ``articles/`` by symbol and ``articles_quarantine/`` and returns ``articles``.
    """
    root = _out(spark, out, "ingest_news_articles")
    raw = tables.read_news_articles(spark, folder)
    latest = materialize(spark, art.enrich(art.latest_articles(raw)))
    _persist_by_symbol(spark, latest.filter(F.col("reason") != "valid").select(*art.CLEAN_COLUMNS, "reason"),
                       f"{root}/articles_quarantine", raw)
    clean = latest.filter(F.col("reason") == "valid").select(*art.CLEAN_COLUMNS)
    return _persist_by_symbol(spark, clean, f"{root}/articles", raw)


def select_universe(spark: SparkSession, folder: str, symbols: list[str] | None = None,
                    start=dt.date(2018, 1, 1), end=dt.date(2024, 1, 1)) -> DataFrame:
    """Clean bars of a symbol list (default: every listed symbol) in ``[start, end)``."""
    clean = pipe.clean_bars(spark, folder)
    universe = tables.read_listings(spark, folder) if symbols is None else list(symbols)
    return prof.select_universe(clean, universe, start, end)


def symbol_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return prof.symbol_coverage(pipe.clean_bars(spark, folder), pipe.clean_articles(spark, folder))


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    return prof.table_profile(tables.read_daily_bars(spark, folder))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    return prof.quarantine_summary(tables.read_daily_bars(spark, folder),
                                   tables.read_news_articles(spark, folder))


def approx_daily_article_counts(spark: SparkSession, folder: str) -> DataFrame:
    return prof.approx_daily_article_counts(tables.read_news_articles(spark, folder))


# ---- price features ---------------------------------------------------------------------------

def returns_features(spark: SparkSession, folder: str) -> DataFrame:
    return ind.returns_features(pipe.clean_bars(spark, folder))


def volume_features(spark: SparkSession, folder: str) -> DataFrame:
    return ind.volume_features(pipe.clean_bars(spark, folder))


def trend_features(spark: SparkSession, folder: str) -> DataFrame:
    return ind.trend_features(pipe.clean_bars(spark, folder))


def returns_volatility_direction(spark: SparkSession, folder: str) -> DataFrame:
    return ind.returns_volatility_direction(pipe.clean_bars(spark, folder))


def ema_series(spark: SparkSession, folder: str, span: int = 10, column: str = "close") -> DataFrame:
    return ind.ema_series(pipe.clean_bars(spark, folder), span, column)


def price_features(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build the price feature table, write it by symbol with a per-symbol cleaning report.

    Writes ``price_features/`` and ``cleaning_audit/`` and returns the feature table.
    """
    root = _out(spark, out, "price_features")
    clean = pipe.clean_bars(spark, folder)
    feats = _persist_by_symbol(spark, ind.price_features(clean), f"{root}/price_features",
                               tables.read_daily_bars(spark, folder))
    write_table(prof.cleaning_audit(clean, feats), f"{root}/cleaning_audit")
    return feats


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    clean = pipe.clean_bars(spark, folder)
    return prof.cleaning_audit(clean, ind.price_features(clean))


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    return prof.label_balance(pipe.price_features(spark, folder))


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return prof.approx_quantiles(pipe.price_features(spark, folder), "symbol", ind.PRICE_FEATURES)


# ---- news ---------------------------------------------------------------------------------

def scored_news(spark: SparkSession, folder: str) -> DataFrame:
    return pipe.scored_news(spark, folder)


def daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return pipe.daily_sentiment(spark, folder)


def news_features(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build the daily news feature table and write it by symbol."""
    root = _out(spark, out, "news_features")
    return _persist_by_symbol(spark, pipe.news_features(spark, folder), f"{root}/news_features",
                              tables.read_news_articles(spark, folder))


def run_status(spark: SparkSession, folder: str) -> DataFrame:
    cov = prof.symbol_coverage(pipe.clean_bars(spark, folder), pipe.clean_articles(spark, folder))
    return prof.run_status(cov, pipe.news_features(spark, folder))


# ---- merged table -----------------------------------------------------------------------------

def merge_price_news(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Join price and news features, write the merged table by symbol and its summary.

    Writes ``merged/`` and ``merge_summary/`` and returns the merged table.
    """
    root = _out(spark, out, "merge_price_news")
    merged = _persist_by_symbol(spark, pipe.merged(spark, folder), f"{root}/merged",
                                tables.read_daily_bars(spark, folder))
    write_table(prof.merge_summary(pipe.clean_bars(spark, folder), merged), f"{root}/merge_summary")
    return merged


def merge_summary(spark: SparkSession, folder: str) -> DataFrame:
    return prof.merge_summary(pipe.clean_bars(spark, folder), pipe.merged(spark, folder))


def news_days(spark: SparkSession, folder: str) -> DataFrame:
    return prof.news_days(pipe.merged(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return prof.null_counts(pipe.merged(spark, folder))


def describe_features(spark: SparkSession, folder: str) -> DataFrame:
    return prof.describe(materialize(spark, pipe.merged(spark, folder)), MERGED_NUMERIC)


# ---- forecast evaluation ----------------------------------------------------------------------

def evaluate_forecasts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Evaluate issued forecasts per variant and symbol; write the results as CSV with a header."""
    root = _out(spark, out, "evaluate_forecasts")
    res = pipe.results(spark, folder)
    write_table(res, f"{root}/results")
    write_csv_report(spark.read.parquet(f"{root}/results"), f"{root}/results_csv")
    return spark.read.schema(res.schema).parquet(f"{root}/results")


def best_epoch(spark: SparkSession, folder: str) -> DataFrame:
    return ev.best_epoch(tables.read_training_log(spark, folder))


def early_stop_point(spark: SparkSession, folder: str) -> DataFrame:
    return ev.early_stop_point(tables.read_training_log(spark, folder))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return ev.classification_report(pipe.predictions(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return ev.confusion_matrix(pipe.predictions(spark, folder))


def prediction_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    return ev.prediction_diagnostics(pipe.predictions(spark, folder))


# ---- variant comparison -----------------------------------------------------------------------

def metric_summary(spark: SparkSession, folder: str) -> DataFrame:
    return cmp.metric_summary(pipe.results(spark, folder))


def metric_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return cmp.metric_extremes(pipe.results(spark, folder))


def sentiment_uplift(spark: SparkSession, folder: str) -> DataFrame:
    return cmp.sentiment_uplift(pipe.results(spark, folder))


def uplift_by_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Which kinds of symbols gain from sentiment: those improved, degraded and unchanged, side by side."""
    return cmp.uplift_by_outcome(sentiment_uplift(spark, folder), returns_features(spark, folder),
                                 pipe.clean_articles(spark, folder))


def uplift_summary(spark: SparkSession, folder: str) -> DataFrame:
    return cmp.uplift_summary(pipe.results(spark, folder))


def win_loss_tie(spark: SparkSession, folder: str) -> DataFrame:
    return cmp.win_loss_tie(pipe.results(spark, folder))


def comparison_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Both variants side by side per symbol; also written as CSV with one header line."""
    root = _out(spark, out, "comparison_report")
    rep = pipe.comparison(spark, folder)
    write_table(rep, f"{root}/comparison")
    back = spark.read.schema(rep.schema).parquet(f"{root}/comparison")
    write_csv_report(back, f"{root}/comparison_csv")
    return back


def sector_summary(spark: SparkSession, folder: str) -> DataFrame:
    return cmp.sector_summary(pipe.comparison(spark, folder))


def convergence_summary(spark: SparkSession, folder: str) -> DataFrame:
    return cmp.convergence_summary(pipe.comparison(spark, folder))


def rank_shift(spark: SparkSession, folder: str) -> DataFrame:
    return cmp.rank_shift(pipe.results(spark, folder))


def top_uplift_symbols(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return cmp.top_uplift_symbols(pipe.comparison(spark, folder), k)


def metric_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return cmp.metric_box_stats(store(spark, pipe.results(spark, folder), "results"))


def metric_density(spark: SparkSession, folder: str) -> DataFrame:
    return cmp.metric_density(store(spark, pipe.results(spark, folder), "results"))


def diff_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return cmp.diff_histogram(pipe.comparison(spark, folder))


def metric_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return cmp.metric_matrix(pipe.comparison(spark, folder))


def distinct_sectors(spark: SparkSession, folder: str) -> DataFrame:
    return cmp.distinct_sectors(pipe.comparison(spark, folder))


# ---- significance -----------------------------------------------------------------------------

def paired_t_test(spark: SparkSession, folder: str) -> DataFrame:
    return sig.paired_t_test(pipe.accuracy_differences(spark, folder))


def wilcoxon_signed_rank(spark: SparkSession, folder: str) -> DataFrame:
    return sig.wilcoxon_signed_rank(pipe.accuracy_differences(spark, folder))


def cohens_d(spark: SparkSession, folder: str) -> DataFrame:
    return sig.cohens_d(pipe.accuracy_differences(spark, folder))


def mean_diff_interval(spark: SparkSession, folder: str, level: float = 0.95) -> DataFrame:
    return sig.mean_diff_interval(pipe.accuracy_differences(spark, folder), level)


def sign_test(spark: SparkSession, folder: str) -> DataFrame:
    return sig.sign_test(pipe.accuracy_differences(spark, folder))


def gain_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Whether sentiment beat the baseline across symbols in each month of forecasts, with all tests."""
    monthly = pipe.predictions(spark, folder).withColumn("month", F.trunc("target_date", "month"))
    return sig.gain_tests(store(spark, cmp.monthly_gains(monthly), "monthly-gains"), ["month"])


def uplift_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return sig.uplift_correlation(pipe.accuracy_differences(spark, folder))


def uplift_trend_line(spark: SparkSession, folder: str) -> DataFrame:
    return sig.uplift_trend_line(pipe.accuracy_differences(spark, folder))


# ---- training sets and models -----------------------------------------------------------------

def training_samples(spark: SparkSession, folder: str) -> DataFrame:
    return pipe.training_samples(spark, folder)


def fit_scaler(spark: SparkSession, folder: str) -> DataFrame:
    return pipe.scaler(spark, folder)


def scale_samples(spark: SparkSession, folder: str) -> DataFrame:
    return pipe.scaled_samples(spark, folder)


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    return ds.class_balance(ds.sample_labels(pipe.merged(spark, folder)))


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    return ds.class_weights(ds.sample_labels(pipe.merged(spark, folder)))


def _train(spark: SparkSession, folder: str, root: str, cfg: mdl.TrainConfig) -> tuple[DataFrame, DataFrame]:
    """Scale, train and store: writes ``scaled/``, ``training/`` (history, checkpoints, status)."""
    scaled = pipe.scaled_rows(spark, folder)
    write_table(scaled, f"{root}/scaled")
    scaled = spark.read.schema(scaled.schema).parquet(f"{root}/scaled")
    write_table(mdl.train_on_rows(scaled, VARIANT_WIDTHS, cfg), f"{root}/training")
    out = spark.read.schema(mdl.TRAIN_OUTPUT).parquet(f"{root}/training")
    write_table(mdl.checkpoints(out), f"{root}/checkpoints")
    return scaled, out


def train_direction_models(spark: SparkSession, folder: str, out: str | None = None,
                           cfg: mdl.TrainConfig = mdl.TrainConfig()) -> DataFrame:
    """Train every (variant, symbol) model; store checkpoints and history; return the history."""
    root = _out(spark, out, "train_direction_models")
    _, trained = _train(spark, folder, root, cfg)
    return mdl.history(trained)


def predict_direction(spark: SparkSession, folder: str, out: str | None = None,
                      cfg: mdl.TrainConfig = mdl.TrainConfig()) -> DataFrame:
    """Train, then score every test window with its symbol's stored best checkpoint."""
    root = _out(spark, out, "predict_direction")
    scaled, _ = _train(spark, folder, root, cfg)
    ckpt = spark.read.parquet(f"{root}/checkpoints")
    return mdl.predict_on_rows(scaled, ckpt, VARIANT_WIDTHS)


def run_experiment(spark: SparkSession, folder: str, out: str | None = None,
                   cfg: mdl.TrainConfig = mdl.TrainConfig()) -> DataFrame:
    """Prepare, train, predict and evaluate both variants for every symbol into one results table.

    A symbol without test windows is 'skipped', one whose training raised is 'failed' (with the
    error); their metrics are NULL so they never enter averages.
    """
    root = _out(spark, out, "run_experiment")
    scaled, trained = _train(spark, folder, root, cfg)
    ckpt = spark.read.parquet(f"{root}/checkpoints")
    preds = mdl.predict_on_rows(scaled, ckpt, VARIANT_WIDTHS)
    write_table(preds, f"{root}/predictions")
    metrics = ev.binary_metrics(spark.read.parquet(f"{root}/predictions")).drop("test_samples")
    sizes = scaled.groupBy("symbol").agg(
        F.count_if(F.col("split") == "train").alias("train_samples"),
        F.count_if(F.col("split") == "test").alias("test_samples")).withColumn(
        "variant", F.explode(F.array(*map(F.lit, VARIANT_WIDTHS))))
    runs = trained.groupBy("variant", "symbol").agg(
        F.max(F.when(F.col("status") == "failed", F.col("error"))).alias("error"))
    best = ckpt.select("variant", "symbol", "best_epoch")
    df = (sizes.filter(F.col("train_samples") > 0)
          .join(runs, ["variant", "symbol"], "left")
          .join(best, ["variant", "symbol"], "left")
          .join(metrics, ["variant", "symbol"], "left"))
    status = (F.when(F.col("test_samples") == 0, "skipped")
              .when(F.col("error").isNotNull() | F.col("best_epoch").isNull(), "failed").otherwise("ok"))
    df = df.withColumn("status", status)
    ok = F.col("status") == "ok"
    res = df.select(
        "variant", "symbol", F.col("train_samples").cast("long"), F.col("test_samples").cast("long"), "status",
        F.when(F.col("status") == "failed", F.coalesce("error", F.lit("no checkpoint was produced"))).alias("error"),
        *[F.when(ok, F.col(c)).alias(c) for c in ("accuracy", "loss", "precision", "recall", "f1_score")],
        F.when(ok, F.col("best_epoch")).cast("int").alias("best_epoch"),
    )
    write_table(res, f"{root}/results")
    return spark.read.schema(res.schema).parquet(f"{root}/results")


def next_day_forecast(spark: SparkSession, folder: str, out: str | None = None,
                      cfg: mdl.TrainConfig = mdl.TrainConfig()) -> DataFrame:
    """Train on all history and forecast the trading day after each symbol's latest features.

    Writes ``samples/`` (one row per symbol and day, from which the windows are cut), ``training/``,
    ``checkpoints/`` and ``forecasts/``.
    """
    root = _out(spark, out, "next_day_forecast")

    def stored(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    samples = stored(ds.next_day_rows(materialize(spark, pipe.merged(spark, folder))), "samples")
    trained = stored(mdl.train_on_rows(samples, VARIANT_WIDTHS, cfg, label_offset=0), "training")
    models = stored(mdl.checkpoints(trained), "checkpoints")
    return stored(mdl.next_day_forecasts_on_rows(samples, trained, models, VARIANT_WIDTHS), "forecasts")


def walk_forward_evaluation(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Train one model over all symbols on the past and test it on the following year, year after year.

    Both variants are tested. Writes the model of each variant and year to the table ``models/`` and the
    scored test samples under ``scored/``; a year needs samples on both sides. Memory does not limit the
    number of symbols or days, and all models are trained in the same passes over the data.
    """
    root = _out(spark, out, "walk_forward_evaluation")
    blocks = store(spark, shared.year_blocks(ds.sample_rows(pipe.merged(spark, folder))), "year-blocks")
    write_table(shared.train_years(blocks, VARIANT_WIDTHS), f"{root}/models")
    models = spark.read.schema(shared.MODEL).parquet(f"{root}/models")
    write_table(shared.score_years(blocks, models), f"{root}/scored")
    return shared.yearly_accuracy(spark.read.schema(shared.SCORED).parquet(f"{root}/scored"),
                                  models.select("variant", "year", "train_samples"))


# ---- exports, scoring and reports -----------------------------------------------------------

def export_news_csv(spark: SparkSession, folder: str, out: str | None = None,
                    files_per_symbol: int = 1) -> DataFrame:
    """Copy the raw feed to one CSV file per symbol, with one header line; return rows per symbol.

    Rows are streamed to the file, so a symbol that carries a large share of the feed costs time but no
    memory. With more ``files_per_symbol`` several tasks share that work, and each file has a header.
    """
    root = _out(spark, out, "export_news_csv")
    counts = csv_export.export_by_symbol(tables.read_news_articles(spark, folder), f"{root}/news",
                                         files_per_key=files_per_symbol)
    write_table(counts, f"{root}/row_counts")
    return spark.read.parquet(f"{root}/row_counts")


def land_market_files(spark: SparkSession, prices: str, news: str, out: str | None = None) -> DataFrame:
    """Read folders of per-symbol price and news CSV files and reconcile every file.

    Writes the accepted rows as typed tables ``prices/`` and ``news/`` and all rows with a missing or
    unreadable date, with their file and reason, under ``prices_quarantine/`` and ``news_quarantine/``.
    Returns delivered, accepted and rejected rows per file.
    """
    root = _out(spark, out, "land_market_files")
    counts = []
    for feed, rows in (("prices", landing.landed_prices(spark, prices)),
                       ("news", landing.landed_news(spark, news, tables.NEWS_ARTICLES))):
        rows = store(spark, rows, f"landed-{feed}")
        write_table(rows.filter(F.col("reason").isNull()).drop("file", "date_text", "reason"), f"{root}/{feed}")
        write_table(rows.filter(F.col("reason").isNotNull()), f"{root}/{feed}_quarantine")
        counts.append(landing.reconcile_files(rows, feed))
    return counts[0].unionByName(counts[1])


def export_candles_csv(spark: SparkSession, folder: str, out: str | None = None,
                       table: str = "candles") -> DataFrame:
    """Copy the intraday candle feed to CSV per symbol and report rows per symbol.

    Any other table with a ``symbol`` column in the folder can be named instead.
    """
    root = _out(spark, out, "export_candles_csv")
    counts = csv_export.export_by_symbol(tables.read_table(spark, folder, table), f"{root}/candles")
    write_table(counts, f"{root}/row_counts")
    return spark.read.parquet(f"{root}/row_counts")


def score_news_articles(spark: SparkSession, folder: str, out: str | None = None,
                        factory=scoring.lexicon_scorer) -> DataFrame:
    """Score every non-blank clean article with the classifier built by ``factory``."""
    root = _out(spark, out, "score_news_articles")
    scores = scoring.score_news_articles(pipe.clean_articles(spark, folder), factory)
    write_table(scores, f"{root}/scores")
    return spark.read.schema(scoring.SCORE_SCHEMA).parquet(f"{root}/scores")


def train_news_classifier(spark: SparkSession, folder: str, out: str | None = None, share: float = 0.8) -> DataFrame:
    """Learn a text classifier from the earlier delivered labels and test it on the later articles.

    Stores the classifier under ``model/`` for ``label_news_articles`` and returns delivered and predicted
    label of each test article. Without any training article there is no model and no row.
    """
    root = _out(spark, out, "train_news_classifier")
    scored = art.scored_news(pipe.clean_articles(spark, folder), tables.read_article_scores(spark, folder), ("published_at",))
    labelled = scored.filter(F.col("label").isNotNull()).select("article_id", "published_at", "full_text", "label")
    earlier, later = texts.split_by_time(labelled, share)
    if earlier.isEmpty():
        return spark.createDataFrame([], "article_id long, label string, pred string, confidence double")
    texts.train(earlier).write().save(f"{root}/model")
    judged = texts.classify(later, PipelineModel.load(f"{root}/model")).select("article_id", "label", "pred", "confidence")
    write_table(judged, f"{root}/predictions")
    return spark.read.schema(judged.schema).parquet(f"{root}/predictions")


def label_news_articles(spark: SparkSession, folder: str, model: str) -> DataFrame:
    """Label every non-blank clean article with the classifier stored at ``model``, without training again."""
    articles = pipe.clean_articles(spark, folder).filter(~F.col("is_blank")).select("article_id", "full_text")
    return texts.classify(articles, PipelineModel.load(model)).select("article_id", F.col("pred").alias("label"), "confidence")


def summary_report(spark: SparkSession, folder: str, out: str | None = None, generated_at=None) -> DataFrame:
    """The nested experiment summary, also written as a JSON document."""
    root = _out(spark, out, "summary_report")
    when = generated_at or dt.datetime.now(dt.timezone.utc)
    results = materialize(spark, pipe.results(spark, folder))
    comparison = cmp.comparison_report(results, tables.read_listings(spark, folder))
    doc = rep.summary_report(results, comparison, when)
    write_table(doc, f"{root}/summary")
    back = spark.read.parquet(f"{root}/summary")
    back.select("report_json").coalesce(1).write.mode("errorifexists").text(f"{root}/summary_json")
    return back


def insights(spark: SparkSession, folder: str, generated_at=None) -> DataFrame:
    when = generated_at or dt.datetime.now(dt.timezone.utc)
    results = materialize(spark, pipe.results(spark, folder))
    comparison = cmp.comparison_report(results, tables.read_listings(spark, folder))
    return rep.insights(rep.summary_report(results, comparison, when))


def feature_drift(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """How far each model feature has moved from its distribution in the twelve months before.

    Writes ``summaries/``, the quantile sketches of each symbol and month, which also answer
    ``drift.range_quartiles`` for any other range of months.
    """
    sketches = drift.monthly_sketches(pipe.merged(spark, folder), ds.SENTIMENT_FEATURES)
    path = f"{_out(spark, out, 'feature_drift')}/summaries"
    write_table(sketches, path)
    return drift.feature_drift(spark.read.parquet(path), ds.SENTIMENT_FEATURES)


def sentiment_direction_link(spark: SparkSession, folder: str) -> DataFrame:
    return prof.sentiment_direction_link(pipe.merged(spark, folder))


# ---- intraday prices and trading --------------------------------------------------------------

def candle_bar_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Where the daily bars and the intraday candles of a symbol disagree, or one of them is missing."""
    return market.candle_bar_reconciliation(market.clean_candles(tables.read_table(spark, folder, "candles")),
                                            pipe.clean_bars(spark, folder))


def news_price_reaction(spark: SparkSession, folder: str, horizon: int = 60) -> DataFrame:
    """Price change in the ``horizon`` minutes after each scored article, to test the labels by the market."""
    scored = art.scored_news(pipe.clean_articles(spark, folder), tables.read_article_scores(spark, folder),
                             ("published_at",))
    return market.news_price_reaction(scored, tables.read_table(spark, folder, "candles"), horizon)


def news_event_study(spark: SparkSession, folder: str, strength: float = 0.5) -> DataFrame:
    """Market-adjusted returns around days of strong news, to see whether news leads or trails prices."""
    return market.news_event_study(pipe.daily_sentiment(spark, folder), ind.returns_features(pipe.clean_bars(spark, folder)),
                                   strength)


def backtest_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """What trading each variant's forecasts would have earned, against holding every forecast symbol."""
    return market.backtest_forecasts(tables.read_forecasts(spark, folder), pipe.clean_bars(spark, folder))
