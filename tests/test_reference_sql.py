"""Jobs agree with the reference SQL statements evaluated by DuckDB on the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.helpers import rows, spark_rows
from tidemark.plans import jobs
from tidemark.sql import reference_sql

RAW = ["daily_bars", "news_articles", "article_scores", "listings", "forecasts", "training_log", "candles"]

CASES = {
    "ingest_daily_bars": "clean_bars",
    "ingest_news_articles": "clean_articles",
    "table_profile": "bar_profile",
    "symbol_coverage": "symbol_coverage",
    "select_universe": "listed_universe",
    "quarantine_summary": "quarantine_reasons",
    "returns_volatility_direction": "return_volatility",
    "scored_news": "scored_news",
    "daily_sentiment": "daily_sentiment",
    "news_features": "news_features",
    "best_epoch": "best_epochs",
    "evaluate_forecasts": "results",
    "confusion_matrix": "confusion_cells",
    "prediction_diagnostics": "forecast_diagnostics",
    "metric_summary": "variant_summary",
    "sentiment_uplift": "accuracy_uplift",
    "win_loss_tie": "metric_wins",
    "comparison_report": "comparison",
    "sector_summary": "sector_gains",
    "rank_shift": "accuracy_ranks",
    "metric_matrix": "metric_differences",
    "distinct_sectors": "sector_counts",
    "classification_report": "class_report",
    "metric_extremes": "metric_extremes",
    "uplift_summary": "uplift_means",
    "convergence_summary": "convergence",
    "top_uplift_symbols": "top_gains",
    "early_stop_point": "patience_stops",
    "uplift_correlation": "gain_correlation",
    "cohens_d": "gain_effect",
    "uplift_trend_line": "gain_trend",
    "metric_box_stats": "metric_boxes",
    "diff_histogram": "diff_bins",
    "metric_density": "metric_kde",
    "sign_test": "sign_counts",
    "paired_t_test": "gain_t_test",
    "wilcoxon_signed_rank": "gain_wilcoxon",
    "returns_features": "return_features",
    "label_balance": "label_shares",
    "cleaning_audit": "cleaning_counts",
    "merge_summary": "merged_summary",
    "news_days": "news_day_rows",
    "mean_diff_interval": "gain_interval",
    "candle_bar_reconciliation": "candle_checks",
    "news_price_reaction": "price_reactions",
}

# equal up to the last bits of transcendental functions (logarithms, long recurrences and products)
CLOSE_CASES = {
    "backtest_forecasts": "forecast_portfolio",
    "news_event_study": "news_event_returns",
    "volume_features": "volume_stats",
    "ema_series": "close_ema",
    "trend_features": "band_stats",        # the columns without exponential averages
}


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", sorted(CASES))
def test_job_matches_reference_sql(spark, job, dataset):
    from tests.conftest import data_root
    folder = os.path.join(data_root(), dataset)
    df = getattr(jobs, job)(spark, folder)
    con = _duck(folder)
    res = con.execute(reference_sql(CASES[job]))
    names = [c[0] for c in res.description]
    idx = [names.index(c) for c in df.columns]
    expected = rows([tuple(r[i] for i in idx) for r in res.fetchall()])
    assert spark_rows(df) == expected


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", sorted(CLOSE_CASES))
def test_job_close_to_reference_sql(spark, job, dataset):
    import numpy as np
    import pandas as pd
    from tests.conftest import data_root
    folder = os.path.join(data_root(), dataset)
    got = getattr(jobs, job)(spark, folder).toPandas()
    con = _duck(folder)
    want = con.execute(reference_sql(CLOSE_CASES[job])).df()
    got = got[[c for c in got.columns if c in want.columns]]
    want = want[list(got.columns)]
    key = list(got.columns[:2])
    got[key[1]] = pd.to_datetime(got[key[1]])
    want[key[1]] = pd.to_datetime(want[key[1]])
    m = got.merge(want, on=key, suffixes=("", "_sql"), how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    for c in got.columns:
        if c in key:
            continue
        a, b = m[c].to_numpy(float), m[c + "_sql"].to_numpy(float)
        assert np.array_equal(np.isnan(a), np.isnan(b)), c
        ok = ~np.isnan(a)
        assert np.allclose(a[ok], b[ok], rtol=1e-10, atol=1e-12), c


@pytest.mark.parametrize("n", [12, 60])
def test_wilcoxon_both_branches_match_sql(spark, n):
    """Exact (up to 50 pairs) and normal-approximation branches agree with the SQL statement."""
    import numpy as np

    from tidemark.operators import significance as sig
    from tidemark.sql import relation_sql

    rng = np.random.default_rng(n)
    base = rng.integers(130, 170, n) / 291
    new = base + rng.integers(-6, 12, n) / 291          # integer steps: ties and zeros occur
    con = duckdb.connect()
    con.execute("CREATE TABLE paired_metrics (symbol VARCHAR, metric VARCHAR, base DOUBLE, new DOUBLE)")
    for i in range(n):
        con.execute("INSERT INTO paired_metrics VALUES (?, 'accuracy', ?, ?)", [f"S{i:03d}", float(base[i]), float(new[i])])
    res = con.execute(relation_sql("gain_wilcoxon"))
    names = [c[0] for c in res.description]
    want = dict(zip(names, res.fetchall()[0]))
    d = spark.createDataFrame([(f"S{i:03d}", float(round(new[i] - base[i], 12))) for i in range(n)], "symbol string, d double")
    got = sig.wilcoxon_signed_rank(d).first().asDict()
    for k in ("n_nonzero", "w_plus", "w_minus", "w_stat", "significant"):
        assert got[k] == want[k], k
    assert got["p_value"] == pytest.approx(want["p_value"], rel=1e-9, abs=1e-12)
