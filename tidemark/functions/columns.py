"""Column expressions shared by the operators. All are JVM-side and codegen friendly."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

INF = float("inf")


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: Column | str) -> Column:
    """The value when it is a finite number, else NULL (NaN and +/-infinity become NULL)."""
    c = col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(INF)), c)


def div(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as double; NULL on a zero divisor or a non-finite result."""
    return finite(F.try_divide(col(num).cast("double"), col(den).cast("double")))


def present(c: Column | str) -> Column:
    """True when a double is neither NULL nor NaN."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def roll(agg, x: Column | str, n: int, w: WindowSpec) -> Column:
    """``agg(x)`` over the row and the ``n - 1`` rows before it in window ``w``.

    NULL unless all ``n`` rows exist and hold a non-NULL ``x`` (rolling statistics with a full
    window only, never a partial one).
    """
    frame = w.rowsBetween(1 - n, Window.currentRow)
    x = col(x)
    return F.when(F.count(x).over(frame) == n, agg(x).over(frame))


def round12(c: Column | str) -> Column:
    """Round to 12 decimals so values that differ only by float noise compare equal."""
    return F.round(col(c), 12)


def ordering_key(c: Column | str) -> Column:
    """A sortable struct for a double where NULL and NaN rank below every number."""
    c = col(c)
    ok = present(c)
    return F.struct(ok.cast("int").alias("p"), F.when(ok, c).otherwise(F.lit(0.0)).alias("v"))
