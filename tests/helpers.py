"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        v = float(v)
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows(records, digits: int = 9):
    return sorted((tuple(norm(x, digits) for x in r) for r in records), key=repr)


def spark_rows(df, digits: int = 9):
    return rows(df.collect(), digits)
