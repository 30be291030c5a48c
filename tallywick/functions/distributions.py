"""Tail probabilities and special functions, from the Commons Math library that ships with Spark.

Spark treats Java reflection calls as non-deterministic and rejects them inside an aggregate, so
project their result to a column before aggregating it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_COMMONS_MATH_SPECIAL_PACKAGE = "org.apache.commons.math3.special"

# Above this many degrees of freedom the incomplete beta function loses precision, while a
# normalising transformation of t (Wallace 1959) is already accurate to nine digits.
_NORMAL_APPROX_MIN_DF = 1e6


def normal_p_value(z: Column) -> Column:
    """Return twice the standard normal upper-tail probability at ``z``, capped at 1."""
    return F.when(z <= 0, 1.0).otherwise(
        _call_java_static("Erf", "erfc", z / math.sqrt(2))
    )


def student_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of Student's t with ``dof`` degrees of freedom."""
    t_squared = t * t
    normal_approx = normal_p_value(F.sqrt((dof - 0.5) * F.log1p(t_squared / dof)))
    exact = _call_java_static(
        "Beta", "regularizedBeta", dof / (dof + t_squared), dof / 2, F.lit(0.5)
    )
    return F.when(dof > _NORMAL_APPROX_MIN_DF, normal_approx).otherwise(exact)


def kolmogorov_p_value(x: Column) -> Column:
    """Return the upper-tail probability of the asymptotic Kolmogorov distribution.

    Two series expansions are used: one converges quickly below 1 and the other above 1. Five terms
    of either are enough for double precision.
    """
    x_squared, terms = x * x, range(1, 6)
    small_x_series = sum(
        F.exp(-((2 * k - 1) ** 2) * math.pi**2 / 8 / x_squared) for k in terms
    )
    large_x_series = sum((-1) ** (k - 1) * F.exp(-2 * k * k * x_squared) for k in terms)
    small_x_tail = 1 - math.sqrt(2 * math.pi) / x * small_x_series
    return F.when(x <= 0, 1.0).when(x < 1, small_x_tail).otherwise(2 * large_x_series)


def log_gamma(x: Column) -> Column:
    """Return the natural logarithm of the gamma function, for positive ``x``."""
    return _call_java_static("Gamma", "logGamma", x)


def _call_java_static(
    class_name: str, method: str, first_arg: Column, *other_args: Column
) -> Column:
    """Call a static method on doubles. Java rejects nulls, so a null ``first_arg`` returns null."""
    args = [arg.cast("double") for arg in (first_arg, *other_args)]
    result = F.reflect(
        F.lit(f"{_COMMONS_MATH_SPECIAL_PACKAGE}.{class_name}"), F.lit(method), *args
    )
    return F.when(first_arg.isNotNull(), result.cast("double"))
