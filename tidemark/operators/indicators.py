"""Technical indicators over clean daily bars, per symbol in trade-date order.

"k rows back" is the k-th earlier clean bar of the symbol, whatever the calendar gap. Rolling
statistics need a full window of non-NULL values (``roll``); divisions by zero and non-finite
results are NULL. All windows share one partitioning (``symbol``) and one order (``trade_date``),
so the whole feature table costs a single exchange; a symbol's series is bounded by its trading
days, and the exponential averages use the blocked recurrence so their cost stays linear.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import div, finite, roll
from tidemark.functions.recurrence import ema_columns

KEY = "symbol"
ORDER = "trade_date"
BAR_VALUES = ["open", "high", "low", "close", "volume"]

RETURN_FEATURES = [
    "log_return", "return_lag_1", "return_lag_2", "return_lag_3", "return_lag_5",
    "price_change_5d", "price_change_10d", "price_change_20d",
]
VOLUME_FEATURES = [
    "high_low_ratio", "open_close_ratio", "volatility_5d", "volatility_10d", "volatility_20d",
    "volume_change", "volume_ma_5", "volume_ma_20", "volume_ratio_5d", "volume_ratio_20d",
    "price_volume_trend",
]
TREND_FEATURES = [
    "sma_5", "sma_10", "sma_20", "ema_10", "ema_20", "price_to_sma_5", "price_to_sma_20", "rsi_14",
    "macd", "macd_signal", "macd_hist", "bollinger_upper", "bollinger_lower", "bollinger_mid",
    "bollinger_width", "bollinger_position",
]
PRICE_FEATURES = RETURN_FEATURES + VOLUME_FEATURES + TREND_FEATURES
FEATURE_INPUTS = BAR_VALUES + PRICE_FEATURES          # the 40 model inputs
PRICE_FEATURE_COLUMNS = ["symbol", "trade_date"] + FEATURE_INPUTS + ["target"]


def series_window():
    return Window.partitionBy(KEY).orderBy(ORDER)


def with_positions(bars: DataFrame) -> DataFrame:
    """Number each symbol's bars from 0 in trade-date order (column ``pos``)."""
    return bars.withColumn("pos", F.row_number().over(series_window()) - 1)


def _log_return(w) -> "F.Column":
    return finite(F.log(div(F.col("close"), F.lag("close").over(w))))


def add_returns(df: DataFrame) -> DataFrame:
    """log_return, lagged returns, multi-day price changes and the next-day label."""
    w = series_window()
    df = df.withColumn("log_return", _log_return(w))
    r = F.col("log_return")
    cols = {f"return_lag_{k}": F.lag(r, k).over(w) for k in (1, 2, 3, 5)}
    for n in (5, 10, 20):
        cols[f"price_change_{n}d"] = div(F.col("close"), F.lag("close", n).over(w)) - 1
    nxt = F.lead(r).over(w)
    cols["target"] = F.when(nxt.isNull(), F.lit(None).cast("int")).otherwise((nxt > 0).cast("int"))
    return df.withColumns(cols)


def add_volume(df: DataFrame) -> DataFrame:
    """Intraday ratios, return volatility and volume features (needs ``log_return``)."""
    w = series_window()
    if "log_return" not in df.columns:
        df = df.withColumn("log_return", _log_return(w))
    r, v = F.col("log_return"), F.col("volume").cast("double")
    cols = {
        "high_low_ratio": div(F.col("high") - F.col("low"), F.col("close")),
        "open_close_ratio": div(F.col("close") - F.col("open"), F.col("open")),
    }
    for n in (5, 10, 20):
        cols[f"volatility_{n}d"] = roll(F.stddev_samp, r, n, w)
    cols["volume_change"] = div(v, F.lag(v).over(w)) - 1
    for n in (5, 20):
        cols[f"volume_ma_{n}"] = roll(F.avg, v, n, w)
    df = df.withColumns(cols)
    return df.withColumns({
        "volume_ratio_5d": div(v, F.col("volume_ma_5")),
        "volume_ratio_20d": div(v, F.col("volume_ma_20")),
        "price_volume_trend": finite(r * v),
    })


def add_trend(df: DataFrame) -> DataFrame:
    """Moving and exponential averages, RSI, MACD and Bollinger bands (needs ``pos``)."""
    w = series_window()
    c = F.col("close")
    delta = F.coalesce(c - F.lag(c).over(w), F.lit(0.0))
    df = df.withColumns({
        "sma_5": roll(F.avg, c, 5, w),
        "sma_10": roll(F.avg, c, 10, w),
        "sma_20": roll(F.avg, c, 20, w),
        "_gain": F.greatest(delta, F.lit(0.0)),
        "_loss": F.greatest(-delta, F.lit(0.0)),
        "_sd20": roll(F.stddev_samp, c, 20, w),
    })
    g = roll(F.avg, F.col("_gain"), 14, w)
    lo = roll(F.avg, F.col("_loss"), 14, w)
    df = df.withColumn("rsi_14", 100 * div(g, g + lo))
    df = ema_columns(df, [("close", 10, "ema_10"), ("close", 20, "ema_20"),
                          ("close", 12, "_ema_12"), ("close", 26, "_ema_26")], KEY, "pos")
    df = df.withColumn("macd", F.col("_ema_12") - F.col("_ema_26"))
    df = ema_columns(df, [("macd", 9, "macd_signal")], KEY, "pos")
    mid, sd = F.col("sma_20"), F.col("_sd20")
    df = df.withColumns({
        "price_to_sma_5": div(c, F.col("sma_5")) - 1,
        "price_to_sma_20": div(c, F.col("sma_20")) - 1,
        "macd_hist": F.col("macd") - F.col("macd_signal"),
        "bollinger_upper": mid + 2 * sd,
        "bollinger_lower": mid - 2 * sd,
        "bollinger_mid": mid,
    })
    df = df.withColumns({
        "bollinger_width": div(F.col("bollinger_upper") - F.col("bollinger_lower"), mid),
        "bollinger_position": div(c - F.col("bollinger_lower"), F.col("bollinger_upper") - F.col("bollinger_lower")),
    })
    return df.drop("_gain", "_loss", "_sd20", "_ema_12", "_ema_26")


def returns_features(clean: DataFrame) -> DataFrame:
    df = add_returns(clean.select(KEY, ORDER, "close"))
    return df.select(KEY, ORDER, *RETURN_FEATURES, "target")


def volume_features(clean: DataFrame) -> DataFrame:
    df = add_volume(clean.select(KEY, ORDER, "open", "high", "low", "close", "volume"))
    return df.select(KEY, ORDER, *VOLUME_FEATURES)


def trend_features(clean: DataFrame) -> DataFrame:
    df = add_trend(with_positions(clean.select(KEY, ORDER, "close")))
    return df.select(KEY, ORDER, *TREND_FEATURES)


def all_price_features(clean: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Every clean bar with its 35 features, label and ``extra`` columns, warm-up rows included."""
    df = with_positions(clean.select(KEY, ORDER, *BAR_VALUES, *extra))
    df = add_trend(add_volume(add_returns(df)))
    return df.select(*PRICE_FEATURE_COLUMNS, *extra)


def complete_rows(df: DataFrame, cols=FEATURE_INPUTS) -> "F.Column":
    cond = None
    for c in cols:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return cond


def price_features(clean: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The feature table: rows whose 40 inputs are all present (the label may be NULL)."""
    df = all_price_features(clean, extra)
    return df.filter(complete_rows(df))


def returns_volatility_direction(clean: DataFrame) -> DataFrame:
    """Daily log return, 20-day volatility and next-day direction, rows with both present."""
    w = series_window()
    df = clean.select(KEY, ORDER, "close").withColumn("log_return", _log_return(w))
    nxt = F.lead("log_return").over(w)
    df = df.withColumns({
        "volatility_20d": roll(F.stddev_samp, F.col("log_return"), 20, w),
        "target": F.when(nxt.isNull(), F.lit(None).cast("int")).otherwise((nxt > 0).cast("int")),
    })
    return df.filter(F.col("log_return").isNotNull() & F.col("volatility_20d").isNotNull()).select(
        KEY, ORDER, "log_return", "volatility_20d", "target")


def ema_series(clean: DataFrame, span: int = 10, column: str = "close") -> DataFrame:
    """Exponential average of one bar column per symbol, exact over the full history."""
    if column not in BAR_VALUES:
        raise ValueError(f"column must be one of {BAR_VALUES}")
    if int(span) != span or span < 1:
        raise ValueError("span must be an integer of at least 1")
    df = with_positions(clean.select(KEY, ORDER, column))
    df = ema_columns(df, [(column, int(span), "ema")], KEY, "pos")
    return df.select(KEY, ORDER, "ema")
