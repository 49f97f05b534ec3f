"""Evaluation of issued direction forecasts and of logged training runs.

Forecasts are reduced to the latest one per (variant, symbol, target_date), then every metric
is one grouped aggregate per (variant, symbol) with partial aggregation; no per-symbol loop and
no collection of predictions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import present

RUN = ["variant", "symbol"]
RESULT_COLUMNS = ["variant", "symbol", "accuracy", "loss", "precision", "recall", "f1_score",
                  "train_samples", "test_samples", "best_epoch"]


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """The latest forecast per (variant, symbol, target_date): greatest scored_at, then id."""
    row = F.struct("forecast_id", "prob_up", "actual", "scored_at")
    order = F.struct("scored_at", "forecast_id")
    return (forecasts.groupBy("variant", "symbol", "target_date")
            .agg(F.max_by(row, order).alias("r"))
            .select("variant", "symbol", "target_date", "r.*"))


def usable_predictions(forecasts: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Latest forecasts with a probability and an outcome, thresholded strictly above 0.5."""
    df = latest_forecasts(forecasts).filter(present("prob_up") & F.col("actual").isNotNull())
    return df.select("variant", "symbol", "target_date", F.col("prob_up").alias("prob"),
                     F.col("actual").alias("target"),
                     (F.col("prob_up") > threshold).cast("int").alias("pred"))


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def log_loss_term(prob: Column, target: Column) -> Column:
    """Binary cross-entropy of one prediction, with ln clamped at -100 (ln 0 included)."""
    q = F.when(target == 1, prob).otherwise(1 - prob)
    return -F.when(q > 0, F.greatest(F.log(q), F.lit(-100.0))).otherwise(F.lit(-100.0))


def confusion_counts(pred: DataFrame, by=RUN) -> DataFrame:
    t, p = F.col("target"), F.col("pred")
    return pred.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((t == 1) & (p == 1)).alias("tp"),
        F.count_if((t == 0) & (p == 1)).alias("fp"),
        F.count_if((t == 1) & (p == 0)).alias("fn"),
        F.count_if((t == 0) & (p == 0)).alias("tn"),
        F.avg(log_loss_term(F.col("prob"), t)).alias("loss"),
    )


def binary_metrics(pred: DataFrame, by=RUN) -> DataFrame:
    """accuracy, loss, precision, recall, f1_score and test_samples per group."""
    c = confusion_counts(pred, by)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return c.select(
        *by,
        ((tp + F.col("tn")) / F.col("n")).alias("accuracy"),
        "loss",
        _safe_ratio(tp, tp + fp).alias("precision"),
        _safe_ratio(tp, tp + fn).alias("recall"),
        _safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1_score"),
        F.col("n").alias("test_samples"),
    )


def latest_epochs(log: DataFrame) -> DataFrame:
    """One row per (variant, symbol, epoch): the latest logged (ties: higher val_acc, lower val_loss)."""
    acc_ok, loss_ok = present("val_acc"), present("val_loss")
    order = F.struct(
        F.col("logged_at").alias("t"),
        acc_ok.cast("int").alias("ap"), F.when(acc_ok, F.col("val_acc")).otherwise(0.0).alias("a"),
        loss_ok.cast("int").alias("lp"), F.when(loss_ok, -F.col("val_loss")).otherwise(0.0).alias("l"),
    )
    cols = ["train_loss", "train_acc", "val_loss", "val_acc", "train_rows", "val_rows", "logged_at"]
    return (log.groupBy("variant", "symbol", "epoch")
            .agg(F.max_by(F.struct(*cols), order).alias("r"))
            .select("variant", "symbol", "epoch", "r.*"))


def best_epoch(log: DataFrame) -> DataFrame:
    """First epoch with the highest validation accuracy and first with the lowest loss, per run."""
    df = latest_epochs(log)
    acc = F.when(present("val_acc"), F.col("val_acc"))
    loss = F.when(present("val_loss"), F.col("val_loss"))
    return df.groupBy(*RUN).agg(
        F.count_distinct("epoch").alias("epochs"),
        F.min_by(F.col("epoch"), F.when(acc.isNotNull(), F.struct(-acc, F.col("epoch")))).alias("best_epoch_acc"),
        F.max(acc).alias("best_val_acc"),
        F.min_by(F.col("epoch"), F.when(loss.isNotNull(), F.struct(loss, F.col("epoch")))).alias("best_epoch_loss"),
        F.min(loss).alias("best_val_loss"),
    )


def early_stop_point(log: DataFrame, patience_baseline: int = 10, patience_other: int = 20,
                     max_epochs: int = 50) -> DataFrame:
    """Epoch at which each logged run should have stopped under the patience rule."""
    df = latest_epochs(log)
    last = df.groupBy(*RUN).agg(F.max("epoch").alias("last_epoch"))
    acc = df.filter(present("val_acc")).select(*RUN, "epoch", "val_acc")
    w = Window.partitionBy(*RUN).orderBy("epoch")
    prev_best = F.greatest(F.coalesce(F.max("val_acc").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                                      F.lit(0.0)), F.lit(0.0))
    acc = acc.withColumn("_i", F.row_number().over(w)).withColumn("_gain", F.col("val_acc") > prev_best)
    acc = acc.withColumn("_last_gain", F.last(F.when(F.col("_gain"), F.col("_i")), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    patience = F.when(F.col("variant") == "baseline", F.lit(patience_baseline)).otherwise(F.lit(patience_other))
    acc = acc.withColumn("_wait", F.col("_i") - F.coalesce(F.col("_last_gain"), F.lit(0)))
    stops = acc.filter(F.col("_wait") >= patience).groupBy(*RUN).agg(F.min("epoch").alias("stop_epoch"))
    out = last.join(stops, RUN, "left")
    status = (F.when(F.col("stop_epoch") == F.col("last_epoch"), "stopped")
              .when(F.col("stop_epoch") < F.col("last_epoch"), "ran_past")
              .when(F.col("stop_epoch").isNull() & (F.col("last_epoch") < max_epochs), "short")
              .otherwise("max_epochs"))
    return out.select(*RUN, patience.cast("int").alias("patience"), F.col("stop_epoch").cast("int"),
                      F.col("last_epoch").cast("int"), status.alias("status"))


def evaluate(pred: DataFrame, log: DataFrame | None) -> DataFrame:
    """The results table: metrics per (variant, symbol) with the logged best epoch and sizes."""
    m = binary_metrics(pred)
    if log is None:
        return m.select(*RUN, "accuracy", "loss", "precision", "recall", "f1_score",
                        F.lit(None).cast("long").alias("train_samples"), "test_samples",
                        F.lit(None).cast("int").alias("best_epoch"))
    best = best_epoch(log).select(*RUN, F.col("best_epoch_acc").alias("best_epoch"))
    rows = log.groupBy(*RUN).agg(F.max("train_rows").cast("long").alias("train_samples"))
    out = m.join(best, RUN, "left").join(rows, RUN, "left")
    return out.select(*RESULT_COLUMNS)


def classification_report(pred: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy, macro and weighted rows."""
    c = confusion_counts(pred)
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "n"))

    def f1(p, r):
        return F.when(p + r == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))

    p1, r1 = _safe_ratio(tp, tp + fp), _safe_ratio(tp, tp + fn)
    p0, r0 = _safe_ratio(tn, tn + fn), _safe_ratio(tn, tn + fp)
    c = c.select(*RUN, "n", p0.alias("p0"), r0.alias("r0"), (tn + fp).alias("s0"),
                 p1.alias("p1"), r1.alias("r1"), (tp + fn).alias("s1"),
                 ((tp + tn) / n).alias("acc"))
    c = c.withColumns({"f0": f1(F.col("p0"), F.col("r0")), "f1": f1(F.col("p1"), F.col("r1"))})
    def row(label, p, r, f, sup):
        return F.struct(F.lit(label).alias("row_label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1_score"),
                        sup.cast("long").alias("support"))

    p0c, p1c, r0c, r1c, f0c, f1c = (F.col(x) for x in ("p0", "p1", "r0", "r1", "f0", "f1"))
    s0c, s1c, nc = F.col("s0"), F.col("s1"), F.col("n")
    none = F.lit(None)
    rows = F.array(
        row("0", p0c, r0c, f0c, s0c),
        row("1", p1c, r1c, f1c, s1c),
        row("accuracy", none, none, F.col("acc"), nc),
        row("macro avg", (p0c + p1c) / 2, (r0c + r1c) / 2, (f0c + f1c) / 2, nc),
        row("weighted avg", (p0c * s0c + p1c * s1c) / nc, (r0c * s0c + r1c * s1c) / nc,
            (f0c * s0c + f1c * s1c) / nc, nc),
    )
    return c.select(*RUN, F.inline(rows)).select(*RUN, "row_label", "precision", "recall", "f1_score",
                                                   F.col("support").cast("long"))


def confusion_matrix(pred: DataFrame) -> DataFrame:
    """Four zero-filled (actual, predicted) cells per run with shares within each actual class."""
    c = confusion_counts(pred)
    cells = F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(c).alias("count"))
        for a, p, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
    ])
    long = c.select(*RUN, (F.col("tn") + F.col("fp")).alias("a0"), (F.col("tp") + F.col("fn")).alias("a1"),
                    F.inline(cells))
    actual_n = F.when(F.col("actual") == 0, F.col("a0")).otherwise(F.col("a1"))
    return long.select(*RUN, "actual", "predicted", F.col("count").cast("long"),
                       F.when(actual_n > 0, 100.0 * F.col("count") / actual_n).alias("pct_of_actual"))


def prediction_diagnostics(pred: DataFrame) -> DataFrame:
    """Class shares, probability spread and a single-class flag per run."""
    return pred.groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("pred").cast("double")).alias("pred_up_share"),
        F.avg(F.col("target").cast("double")).alias("actual_up_share"),
        F.avg("prob").alias("prob_mean"),
        F.stddev_pop("prob").alias("prob_std"),
        F.min("prob").alias("prob_min"),
        F.max("prob").alias("prob_max"),
        (F.min("pred") == F.max("pred")).alias("single_class"),
    )
