"""Card-status log measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Card statuses that mean the card was cancelled, as stored (two digits).
CANCELLED_STATUSES = ("06", "09")


def daily_cancellations(card_log: DataFrame, codes: Sequence[str] = CANCELLED_STATUSES) -> DataFrame:
    """Cancellation events per date (events, not distinct cards); dates without one have no row."""
    return (
        card_log.filter(F.col("new_card_status").isin(*codes))
        .groupBy(F.to_date("transaction_datetime").alias("day"))
        .agg(F.count(F.lit(1)).alias("cancelled_count"))
    )
