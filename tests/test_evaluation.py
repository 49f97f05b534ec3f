"""Forecast evaluation, training-log analysis and significance tests."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.operators import compare as cmp
from tidemark.operators import evaluation as ev
from tidemark.operators import significance as sig

LOG = ("variant string, symbol string, epoch int, train_loss double, train_acc double, val_loss double, "
       "val_acc double, train_rows int, val_rows int, logged_at timestamp")
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Correct test predictions out of 291 per stock (baseline, sentiment) in a published
# ten-stock comparison; their differences are the golden inputs of the paired tests.
GOLDEN_CORRECT = [(154, 153), (153, 166), (164, 164), (145, 153), (157, 165),
                  (166, 170), (146, 159), (158, 163), (137, 157), (155, 161)]


def _diffs(spark):
    rows = [(f"S{i}", b / 291, 0.5, round(s / 291 - b / 291, 12)) for i, (b, s) in enumerate(GOLDEN_CORRECT)]
    return spark.createDataFrame(rows, "symbol string, base_acc double, base_recall double, d double")


def test_paired_t_test_golden(spark):
    r = sig.paired_t_test(_diffs(spark)).first()
    assert r.n == 10 and r.t_stat == pytest.approx(3.766666022594, abs=1e-9)
    assert r.p_value == pytest.approx(0.004439188907, abs=1e-11) and r.significant


def test_wilcoxon_golden(spark):
    r = sig.wilcoxon_signed_rank(_diffs(spark)).first()
    assert r.n_nonzero == 9 and r.w_stat == 1.0 and r.p_value == pytest.approx(0.0078125, abs=1e-15)


def test_sign_test_example(spark):
    r = sig.sign_test(_diffs(spark)).first()
    assert (r.wins, r.losses, r.ties) == (8, 1, 1) and r.p_value == pytest.approx(0.01953125)


def test_interval_and_effect(spark):
    iv = sig.mean_diff_interval(_diffs(spark)).first()
    assert iv.lower == pytest.approx(0.0104, abs=5e-5) and iv.upper == pytest.approx(0.0418, abs=5e-5)
    d = sig.cohens_d(_diffs(spark)).first()
    assert d.d_value == pytest.approx(1.1911, abs=5e-5) and d.effect == "Large effect"


def test_constant_differences_give_nulls(spark):
    df = spark.createDataFrame([("A", 0.5, 0.5, 0.01), ("B", 0.5, 0.5, 0.01)],
                               "symbol string, base_acc double, base_recall double, d double")
    t = sig.paired_t_test(df).first()
    assert t.t_stat is None and t.p_value is None and t.significant is None
    c = sig.uplift_correlation(df).first()
    assert c.r_accuracy is None and c.band is None
    assert sig.uplift_trend_line(df).count() == 0


def test_early_stop_example(spark):
    vals = [0.50, 0.55, 0.55, 0.54]
    rows = [("baseline", "A", i + 1, 0.7, 0.5, 0.7, v, 10, 5, T0 + dt.timedelta(minutes=i)) for i, v in enumerate(vals)]
    log = spark.createDataFrame(rows, LOG)
    r = ev.early_stop_point(log, patience_baseline=2).first()
    assert (r.stop_epoch, r.last_epoch, r.status) == (4, 4, "stopped")
    b = ev.best_epoch(log).first()
    assert b.best_epoch_acc == 2 and b.best_val_acc == 0.55


def test_confusion_zero_filled_and_threshold(spark):
    f = spark.createDataFrame([
        (1, "v", "A", dt.date(2023, 1, 2), 0.5, 1, T0),
        (2, "v", "A", dt.date(2023, 1, 3), 0.5, 0, T0),
        (3, "v", "A", dt.date(2023, 1, 3), 0.9, 1, T0 - dt.timedelta(days=1)),
    ], "forecast_id bigint, variant string, symbol string, target_date date, prob_up double, actual int, "
       "scored_at timestamp")
    pred = ev.usable_predictions(f)
    cells = {(r.actual, r.predicted): r["count"] for r in ev.confusion_matrix(pred).collect()}
    assert cells == {(0, 0): 1, (0, 1): 0, (1, 0): 1, (1, 1): 0}
    diag = ev.prediction_diagnostics(pred).first()
    assert diag.single_class and diag.pred_up_share == 0.0


def test_extremes_ties_go_to_smaller_symbol(spark):
    res = spark.createDataFrame([
        ("baseline", "B", 0.5, 0.6, 0.5, 0.5, 0.5, 10, 5, 1),
        ("baseline", "A", 0.5 + 1e-15, 0.6, 0.5, 0.5, 0.5, 10, 5, 1),
    ], "variant string, symbol string, accuracy double, loss double, precision double, recall double, "
       "f1_score double, train_samples bigint, test_samples bigint, best_epoch int")
    r = {x.metric: x for x in cmp.metric_extremes(res).collect()}
    assert r["accuracy"].best_symbol == "A" and r["accuracy"].worst_symbol == "A"
