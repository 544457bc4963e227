"""Impute transaction amounts that are null after cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    rint,
    when,
)

from ledgerloom.functions import money
from ledgerloom.models import linear
from ledgerloom.sources.scratch import materialize

TEST_ID_SUFFIXES = "012"
_CATEGORICAL_FEATURES = ("service", "payment_method")


def impute_amounts(enriched: DataFrame) -> DataFrame:
    """Return each transaction's `split` ('train', 'test' or 'missing') and `predicted_amount`.

    Amounts are long-tailed, so the model is log-linear and predicts a typical amount rather
    than a mean. The features are service, payment method, and binned net worth and age.
    Training rows with identical features are aggregated into one weighted example, which gives
    the same fit from a table that barely grows with the input size.
    """
    split = when(col("amount").isNull(), "missing").otherwise(
        linear.holdout_split("transaction_id", TEST_ID_SUFFIXES)
    )
    binned_features = {
        "worth_band": rint(4 * log1p("net_worth")),
        "age_band": rint(50 * linear.scale_age(col("age"))),
    }
    output_cols = ["transaction_id", "split", "amount"]
    feature_cols = [*_CATEGORICAL_FEATURES, *binned_features]
    features_df = materialize(
        enriched.withColumns({"split": split, **binned_features}).select(
            output_cols + feature_cols
        )
    )
    train_df = materialize(
        features_df.filter(col("split") == "train")
        .groupBy(feature_cols)
        .agg(count("*").alias("n"), avg(log1p("amount")).alias("log_amount"))
    )
    max_log_amount = train_df.agg(F.max("log_amount")).first()[0]
    if max_log_amount is None:
        return features_df.select(
            *output_cols, lit(None).cast("double").alias("predicted_amount")
        )

    label, weight = col("log_amount"), col("n")
    encoder = linear.TargetEncoder(train_df, _CATEGORICAL_FEATURES, label, weight)
    features = [col(name) for name in _CATEGORICAL_FEATURES]
    features += [
        feature
        for name in binned_features
        for feature in linear.with_missing_flag(col(name))
    ]
    log_prediction = linear.fit_linear(
        encoder.encode(train_df, "log_amount"), features, label, weight, 1e-4
    )
    prediction = expm1(least(greatest(log_prediction, lit(0.0)), lit(max_log_amount)))
    return encoder.encode(features_df, "transaction_id").select(
        *output_cols, prediction.alias("predicted_amount")
    )


def missing_revenue(imputed: DataFrame) -> DataFrame:
    """Summarize reported revenue, estimated missing revenue and test set MAE in one row."""
    is_missing = col("split") == "missing"
    is_test = col("split") == "test"
    prediction = col("predicted_amount")
    return imputed.agg(
        money.total(col("amount")).alias("reported_revenue"),
        count_if(is_missing).alias("n_missing"),
        money.total(when(is_missing, prediction)).alias("estimated_missing_revenue"),
        avg(when(is_test, F.abs(prediction - col("amount")))).alias(
            "test_mean_abs_error"
        ),
    )
