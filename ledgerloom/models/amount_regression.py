"""Linear regression of transaction amounts on client age, net worth and gender."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, covar_pop, lit, log1p

from ledgerloom.functions.identifiers import PLACEHOLDER_ID
from ledgerloom.operators.clients import CLIENT_VALUES, FEMALE

_RESULT_COLUMNS = ("intercept", "age_coef", "worth_coef", "female_coef", "r_squared")
# A feature correlation matrix with an eigenvalue below this is treated as singular (no unique fit).
_SINGULARITY_TOLERANCE = 1e-11


def fit_amount_regression(enriched: DataFrame) -> DataFrame:
    """Fit OLS of ln(1 + amount) on age, ln(1 + net worth) and a female indicator; return one row.

    The fit only needs means and covariances, which are computed in a single pass. The results
    are null if there is no unique solution. `r_squared` is also null if the amount is constant.
    """
    valid_df = enriched.filter(col("client_id") != PLACEHOLDER_ID).dropna(
        subset=["amount", *CLIENT_VALUES]
    )
    train_df = valid_df.select(
        "age",
        log1p("net_worth").alias("worth"),
        (col("gender") == FEMALE).cast("double").alias("female"),
        log1p("amount").alias("target"),
    )
    columns = train_df.columns
    n_rows, means, has_variance, covariances = train_df.agg(
        count("*"),
        array(*map(avg, columns)),
        array(*(F.min(name) < F.max(name) for name in columns)),
        array(
            *(covar_pop(*pair) for pair in combinations_with_replacement(columns, 2))
        ),
    ).first()
    solution = (
        _solve_least_squares(means, covariances, has_variance[-1])
        if all(has_variance[:-1])
        else None
    )
    results = zip(_RESULT_COLUMNS, solution or [None] * len(_RESULT_COLUMNS))
    return enriched.sparkSession.range(1, numPartitions=1).select(
        lit(n_rows).cast("bigint").alias("n_rows"),
        *(lit(value).cast("double").alias(name) for name, value in results),
    )


def _solve_least_squares(
    means: list[float], upper_triangle: list[float], target_has_variance: bool
) -> list | None:
    covariance = np.zeros((len(means), len(means)))
    covariance[np.triu_indices(len(means))] = upper_triangle
    covariance += np.triu(covariance, 1).T
    cov_xx = covariance[:-1, :-1]
    cov_xy = covariance[:-1, -1]
    stddevs = np.sqrt(np.diag(cov_xx))
    correlation = cov_xx / np.outer(stddevs, stddevs)
    if (
        not np.isfinite(correlation).all()
        or np.linalg.eigvalsh(correlation)[0] < _SINGULARITY_TOLERANCE
    ):
        return None
    coefficients = np.linalg.solve(correlation, cov_xy / stddevs) / stddevs
    r_squared = (
        float(coefficients @ cov_xy / covariance[-1, -1])
        if target_has_variance
        else None
    )
    return [
        float(means[-1] - coefficients @ means[:-1]),
        *coefficients.tolist(),
        r_squared,
    ]
