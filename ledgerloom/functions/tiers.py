"""Wealth tier classification."""

from pyspark.sql import Column
from pyspark.sql.functions import when

# Tier labels used in reports, and the net worth bounds of the middle tier.
UNKNOWN_TIER = "Капитал не указан"
LOW_TIER = "Низкий капитал"
MIDDLE_TIER = "Средний капитал"
HIGH_TIER = "Высокий капитал"
MIDDLE_TIER_MIN = 100_000
MIDDLE_TIER_MAX = 1_000_000

TIERS = (UNKNOWN_TIER, LOW_TIER, MIDDLE_TIER, HIGH_TIER)


def wealth_tier(net_worth: Column) -> Column:
    """Map a cleaned net worth to a non-null tier label. The middle tier's bounds are inclusive."""
    return (
        when(net_worth > MIDDLE_TIER_MAX, HIGH_TIER)
        .when(net_worth >= MIDDLE_TIER_MIN, MIDDLE_TIER)
        .when(net_worth.isNotNull(), LOW_TIER)
        .otherwise(UNKNOWN_TIER)
    )
