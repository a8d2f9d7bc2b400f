"""Survival functions (upper-tail probabilities) of the chi-square and F distributions, which Spark SQL lacks.

They run once per test result, never per input row. The formulas are 26.4.4, 26.4.5 and 26.5.8 of
Abramowitz and Stegun, Handbook of Mathematical Functions.
"""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Doubles lose precision below this, so smaller p-values are reported as 0.
MIN_P_VALUE = 1e-300


def chi_square_tail(statistic: float, dof: int) -> float:
    """Return the probability that a chi-square variable with ``dof`` degrees of freedom exceeds ``statistic``."""
    if statistic <= 0:
        return 1.0
    half_stat = statistic / 2
    powers = (i + dof % 2 / 2 for i in range(dof // 2))
    series = math.fsum(
        math.exp(power * math.log(half_stat) - half_stat - math.lgamma(power + 1))
        for power in powers
    )
    return min(1.0, series + (math.erfc(math.sqrt(half_stat)) if dof % 2 else 0.0))


def r_squared_tail(r_squared: float, dof: int) -> float:
    """Return the F-test p-value of a simple linear regression with ``dof`` residual degrees of freedom."""
    if r_squared <= 0:
        return 1.0
    if r_squared >= 1:
        return 0.0
    if r_squared > 3 / (dof + 5):
        return _incomplete_beta(1 - r_squared, dof / 2, 0.5)
    return 1 - _incomplete_beta(r_squared, 0.5, dof / 2)


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Apply :func:`chi_square_tail` to columns, returning null if either argument is null."""
    return _p_value_column(chi_square_tail, statistic, dof)


def trend_p_value(r_squared: Column, dof: Column) -> Column:
    """Apply :func:`r_squared_tail` to columns, returning null if either argument is null."""
    return _p_value_column(r_squared_tail, r_squared, dof)


def _incomplete_beta(x: float, a: float, b: float) -> float:
    """Evaluate the regularized incomplete beta function.

    Expects x <= (a + 1) / (a + b + 2), where the continued fraction converges quickly.
    """
    fraction = 1.0
    for m in range(40 + 2 * math.isqrt(int(a + b)), 0, -1):
        even_term = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd_term = (
            (a + m - 1) * (a + b + m - 1) * x / ((a + 2 * m - 2) * (a + 2 * m - 1))
        )
        fraction = 1 - odd_term / (1 + even_term / fraction)
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) / (a * fraction)


def _p_value_column(
    survival_fn: Callable[[float, int], float], statistic: Column, dof: Column
) -> Column:
    def compute_p_value(value: float | None, dof_value: int | None) -> float | None:
        if value is None or dof_value is None:
            return None
        p_value = survival_fn(value, dof_value)
        return p_value if p_value >= MIN_P_VALUE else 0.0

    @F.arrow_udf(DoubleType())
    def p_values(values: pa.Array, dof_values: pa.Array) -> pa.Array:
        return pa.array(
            list(map(compute_p_value, values.to_pylist(), dof_values.to_pylist())),
            pa.float64(),
        )

    return p_values(statistic, dof)
