"""Reference SQL for the jobs whose results plain SQL can state, over the raw tables as views.

Each ``.sql`` file here computes one relation and may read other relations by name; the
``reference_sql`` builder inlines those as common table expressions, so the statement runs on
any engine with the raw tables registered as views (it is written in DuckDB's dialect). Tests
compare the Spark jobs with these statements.
"""

from __future__ import annotations

from importlib import resources

# relation -> (file, relations it reads besides the raw tables)
RELATIONS: dict[str, tuple[str, list[str]]] = {
    "clean_bars": ("clean_bars.sql", []),
    "clean_articles": ("clean_articles.sql", []),
    "bar_profile": ("bar_profile.sql", []),
    "symbol_coverage": ("symbol_coverage.sql", ["clean_bars", "clean_articles"]),
    "listed_universe": ("listed_universe.sql", ["clean_bars"]),
    "quarantine_reasons": ("quarantine_reasons.sql", []),
    "return_volatility": ("return_volatility.sql", ["clean_bars"]),
    "scored_news": ("scored_articles.sql", ["clean_articles"]),
    "daily_sentiment": ("daily_sentiment_calendar.sql", ["scored_news"]),
    "news_features": ("daily_news_features.sql", ["daily_sentiment", "clean_articles"]),
    "latest_epochs": ("latest_epochs.sql", []),
    "best_epochs": ("best_epochs.sql", ["latest_epochs"]),
    "usable_forecasts": ("usable_forecasts.sql", []),
    "results": ("forecast_results.sql", ["usable_forecasts", "best_epochs"]),
    "confusion_cells": ("confusion_cells.sql", ["usable_forecasts"]),
    "forecast_diagnostics": ("forecast_diagnostics.sql", ["usable_forecasts"]),
    "variant_summary": ("variant_summary.sql", ["results"]),
    "accuracy_uplift": ("accuracy_uplift.sql", ["results"]),
    "paired_metrics": ("paired_metrics.sql", ["results"]),
    "metric_wins": ("metric_wins.sql", ["paired_metrics"]),
    "comparison": ("variant_comparison.sql", ["results"]),
    "sector_gains": ("sector_gains.sql", ["comparison"]),
    "accuracy_ranks": ("accuracy_ranks.sql", ["results"]),
    "metric_differences": ("metric_differences.sql", ["comparison"]),
    "sector_counts": ("sector_counts.sql", ["comparison"]),
    "class_report": ("class_report.sql", ["usable_forecasts"]),
    "metric_extremes": ("metric_extremes.sql", ["results"]),
    "uplift_means": ("uplift_means.sql", ["paired_metrics"]),
    "convergence": ("convergence.sql", ["comparison"]),
    "top_gains": ("top_gains.sql", ["comparison"]),
    "patience_stops": ("patience_stops.sql", ["latest_epochs"]),
    "gain_correlation": ("gain_correlation.sql", ["results"]),
    "gain_effect": ("gain_effect.sql", ["paired_metrics"]),
    "gain_trend": ("gain_trend.sql", ["paired_metrics"]),
    "metric_boxes": ("metric_boxes.sql", ["results"]),
    "diff_bins": ("diff_bins.sql", ["comparison"]),
    "metric_kde": ("metric_kde.sql", ["results"]),
    "sign_counts": ("sign_counts.sql", ["paired_metrics"]),
    "gain_t_test": ("gain_t_test.sql", ["paired_metrics"]),
    "gain_wilcoxon": ("gain_wilcoxon.sql", ["paired_metrics"]),
    "return_features": ("return_features.sql", ["clean_bars"]),
    "volume_stats": ("volume_stats.sql", ["clean_bars"]),
    "close_ema": ("close_ema.sql", ["clean_bars"]),
    "band_stats": ("band_stats.sql", ["clean_bars"]),
    "feature_rows": ("feature_rows.sql", ["clean_bars", "return_features", "volume_stats", "band_stats"]),
    "label_shares": ("label_shares.sql", ["feature_rows"]),
    "cleaning_counts": ("cleaning_counts.sql", ["clean_bars", "feature_rows"]),
    "merged_rows": ("merged_rows.sql", ["clean_bars", "feature_rows", "news_features"]),
    "merged_summary": ("merged_summary.sql", ["clean_bars", "merged_rows"]),
    "news_day_rows": ("news_day_rows.sql", ["merged_rows"]),
    "gain_interval": ("gain_interval.sql", ["paired_metrics"]),
    "candle_checks": ("candle_checks.sql", ["clean_bars"]),
    "price_reactions": ("price_reactions.sql", ["clean_articles", "scored_news"]),
    "news_event_returns": ("news_event_returns.sql", ["return_features", "daily_sentiment"]),
    "forecast_portfolio": ("forecast_portfolio.sql", ["clean_bars"]),
}


def relation_sql(name: str) -> str:
    """The statement of relation ``name`` alone, reading the relations it depends on by name."""
    body = resources.files(__package__).joinpath(RELATIONS[name][0]).read_text(encoding="utf-8")
    lines = [ln for ln in body.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _order(name: str, seen: list[str]) -> None:
    for dep in RELATIONS[name][1]:
        _order(dep, seen)
        if dep not in seen:
            seen.append(dep)


def reference_sql(name: str) -> str:
    """A self-contained statement computing relation ``name`` from the raw tables."""
    deps: list[str] = []
    _order(name, deps)
    if not deps:
        return relation_sql(name)
    ctes = ",\n".join(f"{d} AS (\n{relation_sql(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{relation_sql(name)}\n)"
