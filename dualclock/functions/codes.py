"""Authorisation response-code flags and the remote-channel flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Response codes with a flag of their own: output column name and numeric code.
RESPONSE_CODE_FLAGS = {
    "number_tx_exceeded": 65,
    "cash_withdrawal_exceeded": 61,
    "card_number_invalid": 14,
    "invalid_pin": 55,
    "invalid_cvv": 82,
}


def response_code_number(code: Column) -> Column:
    """The code as an integer after trimming blanks; NULL when it is not a whole number ('N7', '1A')."""
    return F.trim(code).try_cast("int")


def response_code_flags(code: Column, codes: dict[str, int] | None = None) -> dict[str, Column]:
    """One 0/1 flag per code, never NULL."""
    num = response_code_number(code)
    codes = codes or RESPONSE_CODE_FLAGS
    return {name: F.when(num == F.lit(v), 1).otherwise(0).cast("int") for name, v in codes.items()}


def is_remote(acceptor: Column, prefix: str = "REMOTE") -> Column:
    """1 when the channel starts with ``prefix`` (case-sensitive), 0 otherwise, NULL stays NULL."""
    return acceptor.startswith(prefix).cast("int")


def with_response_code_flags(txn: DataFrame) -> DataFrame:
    return txn.select("id", *[c.alias(n) for n, c in response_code_flags(F.col("authorisation_response_cde")).items()])
