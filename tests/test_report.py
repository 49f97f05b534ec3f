"""The summary document and its findings, from a small made-up comparison of two variants."""

from __future__ import annotations

import datetime as dt
import json

from tidemark.operators import compare, report


def test_findings_name_sector_and_symbols(spark):
    accuracy = {"A": (0.50, 0.60), "B": (0.50, 0.55), "C": (0.60, 0.52), "D": (0.50, 0.50)}
    rows = [(v, s, pair[i], 0.7, 0.5, 0.5, 0.5, 80, 20, 3) for s, pair in accuracy.items()
            for i, v in enumerate(("baseline", "sentiment"))]
    results = spark.createDataFrame(
        rows, "variant string, symbol string, accuracy double, loss double, precision double, recall double, "
        "f1_score double, train_samples long, test_samples long, best_epoch int")
    listings = spark.createDataFrame(
        [(s, s, sector, "X", dt.date(2000, 1, 1)) for s, sector in zip("ABCD", ("Steel", "Steel", "Banks", "Banks"))],
        "symbol string, company_name string, sector string, exchange string, listed_on date")
    summary = report.summary_report(results, compare.comparison_report(results, listings), dt.datetime(2024, 1, 1))
    row = summary.first()
    assert (row.dataset.symbols, row.dataset.results, row.dataset.test_samples) == (4, 8, 160)
    assert json.loads(row.report_json)["dataset"]["symbols"] == 4
    found = report.insights(summary).orderBy("position").collect()
    texts = [r.text for r in found]
    assert "Best sector: Steel with a mean gain of +0.0750 over 2 symbols." in texts
    assert "Largest gain: A with +0.1000." in texts and "Largest loss: C with -0.0800." in texts
    assert "Sentiment was higher on 2, lower on 1 and equal on 1 paired symbols." in texts
    assert texts[-1] == "Conclusion: unproven gain." and found[-1].kind == "conclusion"
