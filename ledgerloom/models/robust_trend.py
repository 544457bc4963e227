"""Revenue trends that are robust to outliers such as a campaign month or an incomplete month."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count, pandas_udf, sort_array, struct

from ledgerloom.operators.forecast import monthly_stats

# Enough iterations for the slope to converge to double precision.
_BISECTION_ITERATIONS = 120


def fit_robust_trends(transactions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Fit a least absolute deviations (LAD) line to each group's monthly revenue.

    A series has at most 432 months, so each is fitted within one task. Groups with only one
    month get a null fit.
    """

    @pandas_udf("slope double, intercept double, abs_error double")
    def fit(series: pd.Series) -> pd.DataFrame:
        lines = [fit_lad_line(revenues) for revenues in series]
        return pd.DataFrame(
            lines, columns=["slope", "intercept", "abs_error"], dtype=float
        )

    monthly_revenues = sort_array(collect_list(struct("month", "total_revenue")))[
        "total_revenue"
    ]
    return (
        monthly_stats(transactions, group_cols)
        .groupBy(*group_cols)
        .agg(count("*").alias("n_months"), fit(monthly_revenues).alias("line"))
        .select(*group_cols, "n_months", "line.*")
    )


def fit_lad_line(y: np.ndarray) -> tuple[float | None, float | None, float | None]:
    """Return the slope, intercept and total absolute error of the LAD line through (i, y[i]).

    For a given slope, the optimal intercept is the median residual. The error is then convex in
    the slope, which allows bisection: it decreases as long as the upper half of the residuals
    has a larger sum of x values than the lower half.
    """
    if len(y) < 2:
        return None, None, None
    x, half = np.arange(len(y)), len(y) // 2
    low, high = np.diff(y).min(), np.diff(y).max()
    for _ in range(_BISECTION_ITERATIONS):
        slope = (low + high) / 2
        residual_order = np.argsort(y - slope * x)
        if residual_order[-half:].sum() > residual_order[:half].sum():
            low = slope
        else:
            high = slope
    intercept = np.median(y - slope * x)
    return slope, intercept, np.abs(y - slope * x - intercept).sum()
