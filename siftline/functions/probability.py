"""Tail probabilities that retain relative accuracy for very small p-values.

These call the special functions in Apache Commons Math, which ships with Spark, and avoid the
precision loss of computing ``1 - CDF``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from siftline.functions.columns import ColumnOrName, as_column

MIN_P_VALUE = 1e-300

# Above this threshold, dof / (dof + t^2) is too close to 1 for double precision, while the normal approximation
# is already accurate to nine digits.
_NORMAL_LIMIT_DOF = 1e7


def chi_square_p_value(statistic: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the upper-tail p-value of a chi-square ``statistic`` with ``dof`` degrees of freedom."""
    return _call_special_function(
        "Gamma", "regularizedGammaQ", as_column(dof) / 2, as_column(statistic) / 2
    )


def student_t_two_sided_p_value(statistic: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the two-sided p-value of a Student's t ``statistic`` with ``dof`` degrees of freedom."""
    dof = as_column(dof)
    t_squared = F.pow(statistic, 2)
    normal_approx = chi_square_p_value(
        (dof - 0.5) * F.log1p(t_squared / dof), F.lit(1.0)
    )
    exact = _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t_squared), dof / 2, F.lit(0.5)
    )
    return F.when(dof > _NORMAL_LIMIT_DOF, normal_approx).otherwise(exact)


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    qualified_name = f"org.apache.commons.math3.special.{class_name}"
    probability = F.try_reflect(F.lit(qualified_name), F.lit(method), *args).cast(
        "double"
    )
    return F.when(probability < MIN_P_VALUE, 0.0).otherwise(probability)
