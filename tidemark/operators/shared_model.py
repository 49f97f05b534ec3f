"""One direction model over all symbols, for data that no single task could train on.

Rows stay spread over the cluster: each training step is one distributed pass that adds up the
gradient of a logistic regression, so neither a task nor the driver ever holds more than a few
windows and the weights.

``train`` and ``score`` take any table of windows. ``train_years`` and ``score_years`` give the same
models and probabilities for many years and variants at once: the windows, which repeat each day ten
times and again in every variant, are cut in memory from days stored once, and one pass over these
takes a step of every model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.descent import minimum

STEPS, PENALTY = 25, 0.01
NEVER = 9999   # the year in which the label of a symbol's last sample becomes known
YEAR_BLOCK = "symbol string, year int, days array<date>, targets array<int>, known array<int>, features binary"
MODEL = "variant string, year int, train_samples long, weights array<double>, intercept double"
SCORED = "variant string, symbol string, date date, target int, prob double"


def dated_windows(samples: DataFrame) -> DataFrame:
    """Training samples with flattened windows and ``next_date``, the symbol's next sample, when the label is known."""
    later = F.lead("date").over(Window.partitionBy("variant", "symbol").orderBy("date"))
    return samples.select("variant", "symbol", "date", later.alias("next_date"), "target",
                          array_to_vector(F.flatten("x")).alias("features"))


def split_at(windows: DataFrame, year: int) -> tuple[DataFrame, DataFrame]:
    """Samples whose label was known before ``year``, and the samples dated in it."""
    start = F.lit(f"{year}-01-01").cast("date")
    return windows.filter(F.col("next_date") < start), windows.filter(F.year("date") == year)


def train(windows: DataFrame, steps: int = STEPS, penalty: float = PENALTY) -> LogisticRegressionModel:
    """A model of all ``windows``; features are scaled by their own deviations in these rows only."""
    learner = LogisticRegression(labelCol="target", maxIter=steps, regParam=penalty, family="binomial", standardization=True)
    return learner.fit(windows.select("features", F.col("target").cast("double").alias("target")))


def score(windows: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Probability of an up move for each window."""
    judged = model.transform(windows)
    return judged.select("variant", "symbol", "date", "target", F.element_at(vector_to_array("probability"), 2).alias("prob"))


def year_blocks(rows: DataFrame, length: int = 10) -> DataFrame:
    """One row per symbol and calendar year with samples, made from ``dataset.sample_rows``.

    ``features`` holds the days from ``length`` before the year's first sample to the one before its last, as
    doubles in day order. ``known`` is the year of the symbol's next sample, when a label is surely known. Days
    between samples that label none have the target -1.
    """
    def cut(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", ignore_index=True)
        samples = pdf[pdf["split"].notna()]
        years = samples["date"].map(lambda day: day.year)
        known = years.shift(-1, fill_value=NEVER).reindex(pdf.index, fill_value=NEVER)
        targets = samples["target"].reindex(pdf.index, fill_value=-1).astype(int)
        out = []
        for year, part in years.groupby(years):
            first, last = part.index[0], part.index[-1]
            values = np.stack(pdf["features"].iloc[first - length:last].to_numpy()).astype(float)
            out.append((pdf["symbol"].iloc[0], year, *(c.loc[first:last].tolist() for c in (pdf["date"], targets, known)), values.tobytes()))
        return pd.DataFrame(out, columns=["symbol", "year", "days", "targets", "known", "features"])

    return rows.groupBy("symbol").applyInPandas(cut, YEAR_BLOCK)


def _days(block, length: int) -> np.ndarray:
    return np.frombuffer(block.features).reshape(len(block.targets) + length - 1, -1)


def _sums(blocks: DataFrame, parts: Callable[[tuple], Iterator[tuple[int, np.ndarray]]]) -> dict[int, np.ndarray]:
    """The sum over all blocks of the numbered vectors that ``parts`` gives for each."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for batch in batches:
            for block in batch.itertuples(index=False):
                for key, vector in parts(block):
                    sums[key] = sums[key] + vector if key in sums else vector
        for key, vector in sums.items():
            yield pd.DataFrame({"key": key, "place": np.arange(len(vector)), "value": vector})

    added = blocks.select("targets", "known", "features").mapInPandas(add, "key int, place int, value double").groupBy("key", "place").agg(F.sum("value").alias("value"))
    return {int(key): part.sort_values("place")["value"].to_numpy() for key, part in added.toPandas().groupby("key")}


def _moments(blocks: DataFrame, length: int) -> dict[int, tuple[int, int, np.ndarray, np.ndarray]]:
    """Samples, those with target 1, and mean and squared deviations of each window value, by year of the known label."""
    def windows(block) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        every = np.lib.stride_tricks.sliding_window_view(_days(block, length), length, axis=0)
        for year in set(block.known) - {NEVER}:
            chosen = np.asarray(block.known) == year
            yield int(year), np.asarray(block.targets)[chosen], every[chosen].transpose(0, 2, 1).reshape(chosen.sum(), -1)

    sums = _sums(blocks, lambda block: ((year, np.array([len(y), y.sum(), *x.sum(axis=0)])) for year, y, x in windows(block)))
    means = {year: s[2:] / s[0] for year, s in sums.items()}
    squares = _sums(blocks, lambda block: ((year, ((x - means[year]) ** 2).sum(axis=0)) for year, _, x in windows(block)))
    return {year: (int(s[0]), int(s[1]), means[year], squares[year]) for year, s in sums.items()}


def _logits(days: np.ndarray, weights: np.ndarray, intercepts: np.ndarray, length: int) -> np.ndarray:
    """One column per model; ``weights`` are (models, length, features)."""
    n = len(days) - length + 1
    shares = (days @ weights.transpose(2, 1, 0).reshape(days.shape[1], -1)).reshape(len(days), length, -1)
    return sum(shares[k:k + n, k] for k in range(length)) + intercepts


def _chance(logits: np.ndarray) -> np.ndarray:
    e = np.exp(-np.abs(logits))
    return np.where(logits >= 0, 1.0, e) / (1.0 + e)


def _losses(blocks: DataFrame, years: np.ndarray, weights: np.ndarray, intercepts: np.ndarray, length: int) -> dict[int, np.ndarray]:
    """For each model the summed loss of its training samples and its gradient by intercept and weights."""
    def parts(block) -> Iterator[tuple[int, np.ndarray]]:
        later = np.flatnonzero(years > min(block.known))
        if not len(later):
            return
        days, target = _days(block, length), np.asarray(block.targets)[:, None]
        logits = _logits(days, weights[later], intercepts[later], length)
        trains = np.asarray(block.known)[:, None] < years[later]
        loss = np.where(trains, np.logaddexp(0.0, logits) - target * logits, 0.0).sum(axis=0)
        excess = np.where(trains, _chance(logits) - target, 0.0)
        spread = np.zeros((len(days), length, len(later)))
        for k in range(length):
            spread[k:k + len(target), k] = excess
        slopes = (days.T @ spread.reshape(len(days), -1)).reshape(-1, length, len(later)).transpose(2, 1, 0)
        for i, model in enumerate(later):
            yield int(model), np.concatenate([[loss[i], excess[:, i].sum()], slopes[i].ravel()])

    return _sums(blocks, parts)


def train_years(blocks: DataFrame, widths: dict[str, int], length: int = 10, steps: int = STEPS, penalty: float = PENALTY) -> DataFrame:
    """For each variant and year the model that ``train`` makes of all samples whose label was known before.

    ``widths`` gives how many of the features each variant uses; ``weights`` are in the order of its flattened
    windows. A year without earlier samples has no model.
    """
    moments = _moments(blocks, length)
    models, searches = [], {}
    for year in sorted(r.year for r in blocks.select("year").distinct().collect()):
        n, ups, mean, squares = 0, 0, 0.0, 0.0
        for more, up, its_mean, its_squares in (moments[y] for y in sorted(moments) if y < year):
            squares = squares + its_squares + (its_mean - mean) ** 2 * n * more / (n + more)
            mean = mean + (its_mean - mean) * more / (n + more)
            n, ups = n + more, ups + up
        for variant, width in widths.items() if n else ():
            deviation = np.sqrt(squares / max(n - 1, 1))
            used = (deviation > 1e-12 * np.abs(mean)) & (np.arange(len(mean)) % (len(mean) // length) < width)
            scale = np.divide(1.0, deviation, out=np.zeros_like(mean), where=used)
            odds = np.log(ups) - np.log(n - ups) if 0 < ups < n else np.inf if ups else -np.inf
            point = np.append(np.zeros(len(mean)), odds)
            if np.isfinite(odds):   # samples of one class need no training
                searches[len(models)] = minimum(point, steps)
            models.append({"variant": variant, "year": year, "n": n, "mean": mean, "scale": scale, "point": point})

    def plain(point: np.ndarray, model: dict) -> tuple[np.ndarray, float]:
        """Weights and intercept for features as they are, from those for standardised ones."""
        weights = point[:-1] * model["scale"]
        return weights, point[-1] - weights @ model["mean"]

    points = {i: next(search) for i, search in searches.items()}
    while points:
        tried = list(points)
        weights, intercepts = zip(*(plain(points[i], models[i]) for i in tried), strict=True)
        sums = _losses(blocks, np.array([models[i]["year"] for i in tried]), np.stack(weights).reshape(len(tried), length, -1),
                       np.array(intercepts), length)
        for k, i in enumerate(tried):
            (loss, excess, *slopes), m, w = sums[k] / models[i]["n"], models[i], points[i][:-1]
            gradient = np.append((np.array(slopes) - m["mean"] * excess) * m["scale"] + penalty * w, excess)
            try:
                points[i] = searches[i].send((loss + penalty / 2 * float(w @ w), gradient))
            except StopIteration as done:
                m["point"] = done.value
                del points[i]
    out = []
    for m in models:
        weights, intercept = plain(m["point"], m)
        own = weights.reshape(length, -1)[:, :widths[m["variant"]]].ravel()
        out.append((m["variant"], m["year"], m["n"], own.tolist(), float(intercept)))
    return blocks.sparkSession.createDataFrame(out, MODEL)


def score_years(blocks: DataFrame, models: DataFrame, length: int = 10) -> DataFrame:
    """Probability of an up move for each sample of a year, by each model of that year."""
    by_year = {}
    for m in models.collect():
        by_year.setdefault(m.year, []).append((m.variant, np.array(m.weights).reshape(1, length, -1), m.intercept))

    def score_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples(index=False):
                days, target = _days(block, length), np.asarray(block.targets)
                every = pd.DataFrame({"symbol": block.symbol, "date": block.days, "target": target})
                for variant, weights, intercept in by_year.get(block.year, ()):
                    logits = _logits(days[:, :weights.shape[2]], weights, np.array([intercept]), length)
                    yield every.assign(variant=variant, prob=_chance(logits)[:, 0])[target >= 0]

    return blocks.mapInPandas(score_all, SCORED)


def yearly_accuracy(scored: DataFrame, sizes: DataFrame) -> DataFrame:
    """One row per variant and year; ``sizes`` has the number of training samples of each."""
    tested = scored.groupBy("variant", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("test_samples"), F.count_distinct("symbol").alias("symbols"), F.avg("target").alias("up_share"),
        F.avg(((F.col("prob") > 0.5).cast("int") == F.col("target")).cast("double")).alias("accuracy"))
    return sizes.join(tested, ["variant", "year"]).select(
        "variant", "year", "train_samples", "test_samples", "symbols", "up_share", "accuracy")
