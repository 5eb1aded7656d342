"""Fraud labels and the forecasting target.

``fraud_sp`` carries the label score: above 0 is fraud, 0 or below is genuine,
NULL (or NaN) is unknown. The target ``fraud_amount_accepted`` (``y``) is the
amount of an accepted fraud payment and 0 otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def _zero() -> Column:
    return F.lit(0).cast("decimal(18,2)")


def fraud_label(score: Column) -> Column:
    """1 fraud, -1 genuine, 0 unknown; NaN counts as unknown (Spark orders NaN above every number)."""
    unknown = score.isNull() | F.isnan(score)
    return F.when(unknown, 0).when(score > 0, 1).otherwise(-1).cast("int")


def fraud_amount(label: Column, amount: Column) -> Column:
    """The amount of a fraud row, 0 for every other row."""
    return F.when(label == 1, amount).otherwise(_zero()).cast("decimal(18,2)")


def transaction_accepted(status: Column, accepted_code: str = "ACCP") -> Column:
    """1 when the status is exactly the accepted code (case and blanks matter), else 0, NULL included."""
    return F.when(status == F.lit(accepted_code), 1).otherwise(0).cast("int")


def fraud_amount_accepted(accepted: Column, fraud_amt: Column) -> Column:
    """The target ``y``: the fraud amount of an accepted payment, else 0."""
    return F.when(accepted == 1, fraud_amt).otherwise(_zero()).cast("decimal(18,2)")


def with_targets(txn: DataFrame) -> DataFrame:
    """Add ``fraud_label``, ``fraud_amount``, ``transaction_accepted`` and ``fraud_amount_accepted``."""
    lab = fraud_label(F.col("fraud_sp"))
    fam = fraud_amount(lab, F.col("operation_amount"))
    acc = transaction_accepted(F.col("response_status_cde"))
    return txn.withColumns(
        {
            "fraud_label": lab,
            "fraud_amount": fam,
            "transaction_accepted": acc,
            "fraud_amount_accepted": fraud_amount_accepted(acc, fam),
        }
    )


def event_and_known_day(txn: DataFrame) -> DataFrame:
    """Add ``day`` (payment date) and ``known_day`` (label date, NULL if never classified)."""
    return txn.withColumns(
        {
            "day": F.to_date("transaction_datetime"),
            "known_day": F.to_date("fraud_classification_datetime"),
        }
    )
