"""Wealth tier prediction for clients with no reported net worth."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from ledgerloom.functions.identifiers import PLACEHOLDER_ID
from ledgerloom.functions.tiers import TIERS, wealth_tier
from ledgerloom.models import linear
from ledgerloom.operators.clients import FEMALE
from ledgerloom.sources.scratch import materialize

TEST_ID_SUFFIXES = "0123"
_CATEGORICAL_FEATURES = ("service", "payment_method")
_LABEL_COLUMNS = ["client_id", "split", "actual_tier"]


def predict_wealth_tier(transactions: DataFrame, clients: DataFrame) -> DataFrame:
    """Return the `split`, actual tier and predicted tier of each client with transactions.

    `split` is 'train', 'test' or 'unknown'. Tiers are ordinal, so a single wealth score is
    regressed on the training clients' age, gender, mean log amount and mix of services and payment
    methods. Each client is assigned the tier with the nearest mean score, which avoids a bias
    towards the majority class.
    """
    features = materialize(_build_features(transactions, clients))
    train = features.filter(col("split") == "train")
    if train.isEmpty():
        return features.select(
            *_LABEL_COLUMNS, lit(None).cast("string").alias("predicted_tier")
        )

    feature_cols = [col(name) for name in features.drop(*_LABEL_COLUMNS).columns]
    score = linear.fit_linear(
        train, feature_cols, _tier_ordinal(), lit(1.0), penalty=0.01
    ).alias("score")
    distances = [
        struct(F.abs(col("score") - mean).alias("distance"), lit(tier).alias("tier"))
        for tier, mean in train.groupBy("actual_tier").agg(avg(score)).collect()
    ]
    nearest_tier = array_min(array(*distances))["tier"]
    return features.select(*_LABEL_COLUMNS, score).select(
        *_LABEL_COLUMNS, nearest_tier.alias("predicted_tier")
    )


def _tier_ordinal() -> Column:
    return array_position(lit(list(TIERS)), col("actual_tier"))


def _build_features(transactions: DataFrame, clients: DataFrame) -> DataFrame:
    has_net_worth = col("net_worth").isNotNull()
    n = col("n")
    log_amount = log("amount")
    split = when(has_net_worth, linear.holdout_split("client_id", TEST_ID_SUFFIXES))
    labelled = clients.filter(col("client_id") != PLACEHOLDER_ID).select(
        "client_id",
        split.otherwise("unknown").alias("split"),
        when(has_net_worth, wealth_tier(col("net_worth"))).alias("actual_tier"),
        "age",
        "gender",
    )
    purchases = materialize(
        transactions.groupBy("client_id", *_CATEGORICAL_FEATURES)
        .agg(count("*"), F.sum(log_amount), count(log_amount))
        .toDF("client_id", *_CATEGORICAL_FEATURES, "n", "logs", "n_logs")
        .join(labelled, "client_id")
    )
    train = purchases.filter(col("split") == "train")
    client_features = (
        linear.TargetEncoder(train, _CATEGORICAL_FEATURES, _tier_ordinal(), lit(1))
        .encode(purchases, "client_id")
        .groupBy(labelled.columns)
        .agg(
            try_divide(F.sum("logs"), F.sum("n_logs")).alias("log_amount"),
            log(F.sum(n)).alias("activity"),
            *(
                (F.sum(n * col(name)) / F.sum(n)).alias(name)
                for name in _CATEGORICAL_FEATURES
            ),
        )
    )
    feature_cols = [
        *map(col, ["activity", *_CATEGORICAL_FEATURES]),
        *linear.with_missing_flag(col("log_amount")),
        *linear.with_missing_flag(linear.scale_age(col("age"))),
        col("gender").eqNullSafe(FEMALE).cast("double"),
    ]
    return client_features.select(
        *_LABEL_COLUMNS,
        *(feature.alias(f"input_{i}") for i, feature in enumerate(feature_cols)),
    )
