"""Exponential moving averages by their exact recurrence, as parallel window sums.

``e[0] = x[0]`` and ``e[t] = q e[t-1] + a x[t]`` with ``a = 2 / (span + 1)`` and ``q = 1 - a``.
Spark has no recursive window, and folding the whole history on every row is quadratic, so the
series is cut into blocks of B consecutive rows:

* inside a block, with ``u = a x`` (``u = x`` on the very first row) and ``j`` the position in the
  block, the block-local average is ``local[j] = q^j * running_sum(u * q^-j)``; B is chosen from
  ``q`` so that ``q^-j`` never overflows;
* the average at the end of block k is ``E[k] = q^B E[k-1] + local_k[last]``; since ``q^B`` is tiny,
  the carry into block k is ``E[k-1]`` unrolled over the last M block ends (M chosen so that
  ``q^(B M)`` is below 1e-34, far under double precision), each level one ``last(...)`` window.
  Spans that differ much get blocks of their own, so one or two levels always suffice;
* ``e[j] = local[j] + q^(j+1) * E[k-1]``.

Every window partitions by ``key`` (or ``key`` and block, which the same hash partitioning
satisfies) and orders by block and position, so the whole computation is a few running windows
over one sort: no join, no quadratic fold, and the cost stays linear however long a series is.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_EXP_LIMIT = 640.0     # q^-j stays below e^640 (about 1e278)
_NEGLIGIBLE = 80.0     # carries older than q^(B M) < e^-80 cannot change a double
_SHARED_BLOCKS = 8        # spans up to so many times the smallest share its blocks


def smoothing(span: int) -> tuple[float, float]:
    """(a, q) of an exponential average with the given span."""
    if span < 1:
        raise ValueError("span must be at least 1")
    a = 2.0 / (span + 1.0)
    return a, 1.0 - a


def block_size(spans) -> int:
    """Rows per block so that no ``q^-j`` inside a block overflows, for every span given."""
    return min(max(1, int(_EXP_LIMIT / -math.log(smoothing(s)[1]))) for s in spans)


def ema_columns(df: DataFrame, specs, key: str = "symbol", pos: str = "pos") -> DataFrame:
    """Add one exponential average column per ``(input column, span, output column)``.

    ``pos`` numbers the rows of each ``key`` from 0 in series order; every row of a key must be
    present. Span 1 is the input itself.
    """
    specs = list(specs)
    for x, span, out in specs:
        if span == 1:
            df = df.withColumn(out, F.col(x).cast("double"))
    real = [s for s in specs if s[1] > 1]
    if not real:
        return df
    least = min(span for _, span, _ in real)
    longer = [s for s in real if s[1] > _SHARED_BLOCKS * least]
    if longer:
        df = ema_columns(df, longer, key, pos)
        real = [s for s in real if s not in longer]
    b = block_size(s[1] for s in real)
    levels = 1
    for _, span, _ in real:
        _, q = smoothing(span)
        levels = max(levels, int(math.ceil(_NEGLIGIBLE / (b * -math.log(q)))))

    blk, j = "_ema_blk", "_ema_j"
    block = F.floor(F.col(pos) / b)
    df = df.withColumns({blk: block, j: F.col(pos) - block * b})
    within = Window.partitionBy(key, blk).orderBy(blk, pos).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(key).orderBy(blk, pos).rowsBetween(Window.unboundedPreceding, -1)
    is_end = F.col(j) == b - 1
    locals_ = {}
    for x, span, out in real:
        a, q = smoothing(span)
        u = F.when(F.col(pos) == 0, F.col(x)).otherwise(F.lit(a) * F.col(x)).cast("double")
        locals_[f"_loc_{out}"] = F.pow(F.lit(q), F.col(j)) * F.sum(u * F.pow(F.lit(q), -F.col(j))).over(within)
    df = df.withColumns(locals_)
    carries = {out: F.last(F.when(is_end, F.col(f"_loc_{out}")), ignorenulls=True).over(before)
               for _, _, out in real}
    for _ in range(levels - 1):
        df = df.withColumns({f"_carry_{out}": carries[out] for _, _, out in real})
        for _, span, out in real:
            _, q = smoothing(span)
            end_value = F.when(is_end, F.col(f"_loc_{out}") + F.lit(q ** b) * F.coalesce(F.col(f"_carry_{out}"), F.lit(0.0)))
            carries[out] = F.last(end_value, ignorenulls=True).over(before)
    outs = {}
    for _, span, out in real:
        _, q = smoothing(span)
        outs[out] = F.col(f"_loc_{out}") + F.pow(F.lit(q), F.col(j) + 1) * F.coalesce(carries[out], F.lit(0.0))
    df = df.withColumns(outs)
    drop = [blk, j] + [f"_loc_{o}" for _, _, o in real] + [f"_carry_{o}" for _, _, o in real]
    return df.drop(*[c for c in drop if c in df.columns])
