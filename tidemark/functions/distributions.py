"""Distribution functions as SQL expressions, evaluated on the JVM.

They call the special functions of Apache Commons Math, which ships with Spark, through SQL
``reflect``; ``reflect`` returns a string, so results are cast back to double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def _d(c) -> Column:
    return (c if isinstance(c, Column) else F.lit(c)).cast("double")


def regularized_beta(x, a, b) -> Column:
    """I_x(a, b), the regularized incomplete beta function."""
    return F.reflect(F.lit(_BETA), F.lit("regularizedBeta"), _d(x), _d(a), _d(b)).cast("double")


def erfc(x) -> Column:
    return F.reflect(F.lit(_ERF), F.lit("erfc"), _d(x)).cast("double")


def student_t_two_sided_p(t, df) -> Column:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    t, df = _d(t), _d(df)
    return regularized_beta(df / (df + t * t), df / 2.0, F.lit(0.5))


def normal_two_sided_p(z) -> Column:
    """P(|Z| >= |z|) for a standard normal Z."""
    return erfc(F.abs(_d(z)) / F.sqrt(F.lit(2.0)))


def binomial_upper_tail(k, n) -> Column:
    """P(X >= k) for X ~ Binomial(n, 1/2), k >= 1: I_{1/2}(k, n - k + 1)."""
    return regularized_beta(F.lit(0.5), _d(k), _d(n) - _d(k) + 1.0)


def student_t_quantile(p, df, iterations: int = 90) -> Column:
    """The p-quantile (p > 1/2) of Student's t with ``df`` degrees of freedom, by bisection.

    Upper tail ``P(T > t) = I_{df/(df+t^2)}(df/2, 1/2) / 2`` is decreasing in t; the search
    interval [0, 1e6] is halved ``iterations`` times.
    """
    df = _d(df)
    tail = 1.0 - _d(p)

    def step(acc, _i):
        mid = (acc["lo"] + acc["hi"]) / 2.0
        upper = regularized_beta(df / (df + mid * mid), df / 2.0, F.lit(0.5)) / 2.0
        return F.when(upper > tail, F.struct(mid.alias("lo"), acc["hi"].alias("hi"))).otherwise(
            F.struct(acc["lo"].alias("lo"), mid.alias("hi")))

    start = F.struct(F.lit(0.0).alias("lo"), F.lit(1.0e6).alias("hi"))
    res = F.aggregate(F.sequence(F.lit(1), F.lit(iterations)), start, step)
    return (res["lo"] + res["hi"]) / 2.0
