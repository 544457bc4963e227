"""Linear models as plain column expressions, and shared feature engineering helpers."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, substring, when

from ledgerloom.operators.joins import lookup_join
from ledgerloom.sources.scratch import materialize

# Smoothing: shrink each category's effect towards zero as if by this many rows with the mean label.
PRIOR_ROWS = 10


def fit_linear(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column,
    penalty: float,
) -> Column:
    """Fit a ridge regression in one pass, and return its prediction as an expression."""
    vectors_df = train_df.select(
        array_to_vector(array(*features)).alias("features"),
        label.alias("label"),
        weight.alias("weight"),
    )
    model = LinearRegression(solver="normal", weightCol="weight", regParam=penalty).fit(
        vectors_df
    )
    terms = (
        feature * coef
        for feature, coef in zip(features, model.coefficients.toArray().tolist())
    )
    return sum(terms, lit(model.intercept))


class TargetEncoder:
    """Encode each category as the smoothed deviation of its mean label from the overall mean.

    Every category gets its own effect, regardless of cardinality. Null is treated as a category.
    """

    def __init__(
        self, train_df: DataFrame, columns: Sequence[str], label: Column, weight: Column
    ):
        self._columns = columns
        category_stats = materialize(
            train_df.select(
                *columns, weight.alias("weight"), (weight * label).alias("sum")
            )
            .unpivot(["weight", "sum"], list(columns), "name", "value")
            .groupBy(array("name", "value").alias("category"))
            .agg(F.sum("weight").alias("count"), F.sum("sum").alias("sum"))
        )
        overall_mean = lit(
            category_stats.agg(F.sum("sum") / F.sum("count")).first()[0]
        ).cast("double")
        effect = (col("sum") - overall_mean * col("count")) / (
            col("count") + PRIOR_ROWS
        )
        self._effects = category_stats.select(
            "category", "count", effect.alias("effect")
        )

    def encode(self, df: DataFrame, salt_by: str) -> DataFrame:
        """Replace each category with its effect, or 0 if it was not seen in training."""
        join_effects = partial(
            lookup_join, salt_by=salt_by, how="left", key_counts=self._effects
        )
        for name in self._columns:
            df = (
                df.withColumn("category", array(lit(name), name))
                .transform(join_effects, self._effects.drop("count"), "category")
                .withColumn(name, coalesce("effect", lit(0.0)))
                .drop("category", "effect")
            )
        return df


def with_missing_flag(value: Column) -> list[Column]:
    """Fill nulls with 0 and add a missing indicator, so a linear model can learn their effect."""
    return [coalesce(value, lit(0.0)), value.isNull().cast("double")]


def scale_age(age: Column) -> Column:
    """Scale age to [0, 1) to limit the influence of mistyped values on a linear model."""
    return 1 - 100 / (age + 100)


def holdout_split(id_col: str, test_suffixes: str) -> Column:
    """Split deterministically: 'test' if the id ends in one of `test_suffixes`, else 'train'."""
    is_test = substring(id_col, -1, 1).isin(*test_suffixes)
    return when(is_test, "test").otherwise("train")
