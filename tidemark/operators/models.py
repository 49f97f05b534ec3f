"""Per-symbol direction classifiers as one grouped Spark job.

Each (variant, symbol) trains independently inside ``groupBy(...).applyInPandas``: Spark
shuffles the scaled windows of one symbol to one task (a symbol's samples are bounded by its
trading days), the learner runs there with a seed derived from the group key, and the output is
the per-epoch history plus the best checkpoint. A failure in one group becomes a ``failed`` row
with its error message and does not stop the other groups.

The learner is pluggable (``TrainConfig.learner``): a function of the fitted and validation
arrays, the configuration, the patience and the group seed that returns the per-epoch history
``(epoch, train_loss, train_acc, val_loss, val_acc)`` and the best checkpoint
``(epoch, weights, bias)`` of a linear scorer over the flattened window. The default is a
logistic model trained with mini-batch Adam and binary cross-entropy in numpy, deterministic
for a given seed. Scoring a stored checkpoint needs no Python: the logit is a dot product of two
arrays in Spark SQL.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRAIN_OUTPUT = T.StructType([
    T.StructField("variant", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("train_loss", T.DoubleType()),
    T.StructField("train_acc", T.DoubleType()),
    T.StructField("val_loss", T.DoubleType()),
    T.StructField("val_acc", T.DoubleType()),
    T.StructField("is_best", T.BooleanType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("bias", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("train_rows", T.IntegerType()),
    T.StructField("val_rows", T.IntegerType()),
])


@dataclass(frozen=True)
class TrainConfig:
    """Settings shared by every group of one training job."""
    max_epochs: int = 50
    patience: dict | None = None          # per variant; default 10 for baseline, 20 otherwise
    batch_size: int = 32
    learning_rate: float = 0.001
    weight_decay: float = 1e-5
    validation_share: float = 0.2
    seed: int = 42
    learner: Callable | None = None       # default: fit_logistic

    def fit(self, *args):
        return (self.learner or fit_logistic)(*args)

    def patience_for(self, variant: str) -> int:
        if self.patience and variant in self.patience:
            return int(self.patience[variant])
        return 10 if variant == "baseline" else 20


def group_seed(base: int, variant: str, symbol: str) -> int:
    """A repeatable per-group seed (independent of group order and of the Python hash seed)."""
    return (base * 1_000_003 + zlib.crc32(f"{variant}\x00{symbol}".encode("utf-8"))) % (2 ** 32)


def _sigmoid(z):
    e = np.exp(-np.abs(z))  # never overflows
    return np.where(z >= 0, 1.0, e) / (1.0 + e)


def _bce(p, y):
    q = np.where(y == 1, p, 1.0 - p)
    with np.errstate(divide="ignore"):
        return float(np.mean(-np.maximum(np.log(q), -100.0))) if len(y) else float("nan")


def _acc(p, y):
    return float(np.mean((p > 0.5).astype(int) == y)) if len(y) else float("nan")


def fit_logistic(x_train, y_train, x_val, y_val, cfg: TrainConfig, patience: int, seed: int):
    """Train with early stopping on validation accuracy; returns (history, best weights, bias).

    Training stops after the first epoch that ends ``patience`` epochs without a strict gain
    in validation accuracy (the best starting at 0), or at ``max_epochs``. The checkpoint is
    the first epoch with the highest validation accuracy.
    """
    rng = np.random.default_rng(seed)
    d = x_train.shape[1]
    w = rng.normal(0.0, np.sqrt(2.0 / (d + 1)), size=d)
    b = 0.0
    m_w, v_w, m_b, v_b = np.zeros(d), np.zeros(d), 0.0, 0.0
    beta1, beta2, eps, step = 0.9, 0.999, 1e-8, 0
    best_acc, wait = 0.0, 0
    best = (None, w.copy(), b)
    history = []
    for epoch in range(1, cfg.max_epochs + 1):
        for start in range(0, len(y_train), cfg.batch_size):
            xb, yb = x_train[start:start + cfg.batch_size], y_train[start:start + cfg.batch_size]
            p = _sigmoid(xb @ w + b)
            g = p - yb
            gw = xb.T @ g / len(yb) + cfg.weight_decay * w
            gb = float(np.mean(g))
            step += 1
            m_w = beta1 * m_w + (1 - beta1) * gw
            v_w = beta2 * v_w + (1 - beta2) * gw * gw
            m_b = beta1 * m_b + (1 - beta1) * gb
            v_b = beta2 * v_b + (1 - beta2) * gb * gb
            corr1, corr2 = 1 - beta1 ** step, 1 - beta2 ** step
            w = w - cfg.learning_rate * (m_w / corr1) / (np.sqrt(v_w / corr2) + eps)
            b = b - cfg.learning_rate * (m_b / corr1) / (np.sqrt(v_b / corr2) + eps)
        p_tr, p_va = _sigmoid(x_train @ w + b), _sigmoid(x_val @ w + b)
        val_acc = _acc(p_va, y_val)
        history.append((epoch, _bce(p_tr, y_train), _acc(p_tr, y_train), _bce(p_va, y_val), val_acc))
        if best[0] is None:
            best = (epoch, w.copy(), b)
        if val_acc > best_acc:
            best_acc, wait = val_acc, 0
            best = (epoch, w.copy(), b)
        else:
            wait += 1
        if wait >= patience:
            break
    return history, best


def _flatten(x_col: pd.Series) -> np.ndarray:
    rows = [np.concatenate([np.asarray(step, dtype=float) for step in sample]) for sample in x_col]
    return np.vstack(rows) if rows else np.zeros((0, 0))


def train_group(pdf: pd.DataFrame, cfg: TrainConfig) -> pd.DataFrame:
    """Train one (variant, symbol) group of scaled training samples."""
    pdf = pdf.sort_values("date")
    return _train_model(str(pdf["variant"].iloc[0]), str(pdf["symbol"].iloc[0]), lambda: _flatten(pdf["x"]),
                        pdf["target"], cfg)


def _train_model(variant: str, symbol: str, windows: Callable[[], np.ndarray], target: pd.Series,
                 cfg: TrainConfig) -> pd.DataFrame:
    """History and best checkpoint of one model, or the error that stopped it; samples are in time order."""
    base = {"variant": variant, "symbol": symbol}
    try:
        n = len(target)
        n_fit = int(math.floor(n * (1.0 - cfg.validation_share) + 1e-9))
        n_val = n - n_fit
        if n_fit < 1 or n_val < 1:
            raise ValueError(f"too few training samples ({n}) to hold out validation windows")
        x = windows()
        if not np.all(np.isfinite(x)):
            raise ValueError("non-finite feature values in scaled windows")
        y = target.to_numpy(dtype=int)
        history, (best_epoch, w, b) = cfg.fit(
            x[:n_fit], y[:n_fit], x[n_fit:], y[n_fit:], cfg, cfg.patience_for(variant),
            group_seed(cfg.seed, variant, symbol))
        rows = []
        for epoch, tl, ta, vl, va in history:
            is_best = epoch == best_epoch
            rows.append({**base, "epoch": epoch, "train_loss": tl, "train_acc": ta, "val_loss": vl, "val_acc": va,
                         "is_best": is_best, "weights": w.tolist() if is_best else None,
                         "bias": float(b) if is_best else None, "status": "ok", "error": None,
                         "train_rows": n_fit, "val_rows": n_val})
        return pd.DataFrame(rows, columns=TRAIN_OUTPUT.fieldNames())
    except Exception as exc:  # isolate the failure to this group
        return pd.DataFrame([{**base, "epoch": None, "train_loss": None, "train_acc": None, "val_loss": None,
                              "val_acc": None, "is_best": False, "weights": None, "bias": None,
                              "status": "failed", "error": f"{type(exc).__name__}: {exc}",
                              "train_rows": None, "val_rows": None}], columns=TRAIN_OUTPUT.fieldNames())


def train_direction_models(scaled: DataFrame, cfg: TrainConfig = TrainConfig()) -> DataFrame:
    """Per-epoch history, best checkpoint and status of every (variant, symbol) model."""
    train = scaled.filter(F.col("split") == "train").select("variant", "symbol", "date", "x", "target")
    return train.groupBy("variant", "symbol").applyInPandas(lambda pdf: train_group(pdf, cfg), TRAIN_OUTPUT)


def _samples(pdf: pd.DataFrame, split: str, length: int, label_offset: int) -> tuple[pd.DataFrame, Callable[[int], np.ndarray]]:
    """A symbol's samples of one split, and their flattened windows for the first so many features."""
    pdf = pdf.sort_values("date", ignore_index=True)
    chosen = pdf[pdf["split"] == split]

    def windows(features: int) -> np.ndarray:
        values = np.stack(pdf["features"].to_numpy()).astype(float)[:, :features]
        every = np.lib.stride_tricks.sliding_window_view(values, length, axis=0)
        return every[chosen.index.to_numpy() + 1 - length - label_offset].transpose(0, 2, 1).reshape(len(chosen), -1)

    return chosen, windows


def train_on_rows(rows: DataFrame, widths: dict[str, int], cfg: TrainConfig = TrainConfig(), length: int = 10,
                  label_offset: int = 1) -> DataFrame:
    """``train_direction_models`` from one row per symbol and day; the windows are cut inside the task.

    ``rows`` come from ``dataset.scaled_rows``. ``widths`` gives how many of the features each variant uses.
    Windows end ``label_offset`` rows before the row that labels them.
    """
    def train(pdf: pd.DataFrame) -> pd.DataFrame:
        known, windows = _samples(pdf, "train", length, label_offset)
        if known.empty:
            return pd.DataFrame(columns=TRAIN_OUTPUT.fieldNames())
        return pd.concat([_train_model(variant, str(known["symbol"].iloc[0]), lambda: windows(width), known["target"], cfg)
                          for variant, width in widths.items()])

    return rows.groupBy("symbol").applyInPandas(train, TRAIN_OUTPUT)


def predict_on_rows(rows: DataFrame, ckpt: DataFrame, widths: dict[str, int], threshold: float = 0.5,
                    length: int = 10, label_offset: int = 1) -> DataFrame:
    """``predict_direction`` from one row per symbol and day."""
    def predict(pdf: pd.DataFrame, models: pd.DataFrame) -> pd.DataFrame:
        ahead, windows = _samples(pdf, "test", length, label_offset)
        out = [ahead.assign(variant=m.variant, prob=_sigmoid(windows(widths[m.variant]) @ np.asarray(m.weights) + m.bias))
               for m in models.itertuples() if len(ahead)]
        if not out:
            return pd.DataFrame(columns=["variant", "symbol", "date", "target", "prob"])
        return pd.concat(out)[["variant", "symbol", "date", "target", "prob"]]

    scored = rows.groupBy("symbol").cogroup(ckpt.select("variant", "symbol", "weights", "bias").groupBy("symbol")).applyInPandas(
        predict, "variant string, symbol string, date date, target int, prob double")
    return scored.withColumn("pred", (F.col("prob") > threshold).cast("int"))


def history(train_output: DataFrame) -> DataFrame:
    return train_output.filter(F.col("status") == "ok").select(
        "variant", "symbol", "epoch", "train_loss", "train_acc", "val_loss", "val_acc")


def checkpoints(train_output: DataFrame) -> DataFrame:
    """One row per trained (variant, symbol): best epoch, flattened weights and bias."""
    return train_output.filter(F.col("is_best")).select(
        "variant", "symbol", F.col("epoch").alias("best_epoch"), "weights", "bias", "train_rows", "val_rows")


def predict_direction(scaled: DataFrame, ckpt: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Probability of an up move for each test window from its group's checkpoint, in Spark SQL."""
    test = scaled.filter(F.col("split") == "test")
    df = test.join(ckpt.select("variant", "symbol", "weights", "bias"), ["variant", "symbol"])
    dot = F.aggregate(F.zip_with(F.flatten("x"), F.col("weights"), lambda a, w: a * w), F.lit(0.0),
                      lambda acc, v: acc + v)
    z = dot + F.col("bias")
    e = F.exp(-F.abs(z))
    prob = F.when(z >= 0, 1.0).otherwise(e) / (1.0 + e)
    return df.select("variant", "symbol", "date", "target", prob.alias("prob"),
                     (prob > threshold).cast("int").alias("pred"))


def next_day_forecasts(samples: DataFrame, trained: DataFrame, ckpt: DataFrame) -> DataFrame:
    """The forecast from each group's latest window, or the error that left it without a model."""
    return _forecasts(samples, trained, predict_direction(samples, ckpt))


def next_day_forecasts_on_rows(rows: DataFrame, trained: DataFrame, ckpt: DataFrame, widths: dict[str, int],
                               length: int = 10) -> DataFrame:
    """``next_day_forecasts`` from ``dataset.next_day_rows``; only each symbol's last window is scored."""
    samples = rows.filter(F.col("split").isNotNull()).select(
        F.explode(F.array(*map(F.lit, widths))).alias("variant"), "symbol", "date", "split")
    last = rows.filter(F.col("rows_left") < length).drop("rows_left")
    return _forecasts(samples, trained, predict_on_rows(last, ckpt, widths, length=length, label_offset=0))


def _forecasts(samples: DataFrame, trained: DataFrame, predicted: DataFrame) -> DataFrame:
    run = ["variant", "symbol"]
    groups = samples.groupBy(*run).agg(F.max(F.when(F.col("split") == "test", F.col("date"))).alias("as_of"),
                                       F.count_if(F.col("split") == "train").alias("train_windows"))
    errors = trained.groupBy(*run).agg(F.max("error").alias("error"))
    scores = predicted.select(*run, F.col("prob").alias("prob_up"), "pred")
    df = groups.filter(F.col("as_of").isNotNull()).join(errors, run, "left").join(scores, run, "left")
    missing = F.when(F.col("prob_up").isNull(), F.coalesce("error", F.lit("no labelled window to train on")))
    return df.select(*run, "as_of", "train_windows", "prob_up", "pred", missing.alias("error"))


def load_checkpoints(spark, path: str) -> DataFrame:
    """Stored checkpoints ``(variant, symbol, best_epoch, weights, bias, ...)`` written by a training job."""
    return spark.read.parquet(path)
