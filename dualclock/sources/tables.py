"""Declared schemas of the input tables and checked, schema-aligned reads.

Transactions come in two extracts: a history and a later extract with extra
columns in another order. They are aligned by name to the history's eleven
columns and appended without deduplication. The card-status logs share one
layout and are appended by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TXN_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("transaction_datetime", T.TimestampNTZType()),
        T.StructField("fraud_classification_datetime", T.TimestampNTZType()),
        T.StructField("fraud_sp", T.DoubleType()),
        T.StructField("operation_amount", T.DecimalType(18, 2)),
        T.StructField("response_status_cde", T.StringType()),
        T.StructField("authorisation_response_cde", T.StringType()),
        T.StructField("fraud_acceptor_cde", T.StringType()),
        T.StructField("merchant_name", T.StringType()),
        T.StructField("mcc", T.StringType()),
        T.StructField("pan_encrypted", T.StringType()),
    ]
)

CARD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("pan_encrypted", T.StringType()),
        T.StructField("transaction_datetime", T.TimestampNTZType()),
        T.StructField("old_card_status", T.StringType()),
        T.StructField("new_card_status", T.StringType()),
    ]
)

IMAGE_TYPE = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("nChannels", T.IntegerType()),
        T.StructField("mode", T.IntegerType()),
        T.StructField("data", T.BinaryType()),
    ]
)

FRAMES_SCHEMA = T.StructType(
    [
        T.StructField("frame_id", T.LongType()),
        T.StructField("camera_id", T.LongType()),
        T.StructField("frame_ts", T.TimestampNTZType()),
        T.StructField("image", IMAGE_TYPE),
    ]
)

BOX_TYPE = T.StructType(
    [
        T.StructField("class_id", T.IntegerType()),
        T.StructField("conf", T.DoubleType()),
        T.StructField("x1", T.DoubleType()),
        T.StructField("y1", T.DoubleType()),
        T.StructField("x2", T.DoubleType()),
        T.StructField("y2", T.DoubleType()),
    ]
)

DETECTIONS_SCHEMA = T.StructType(
    [
        T.StructField("frame_id", T.LongType()),
        T.StructField("camera_id", T.LongType()),
        T.StructField("frame_ts", T.TimestampNTZType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("detections", T.ArrayType(BOX_TYPE)),
    ]
)

CLASSES_SCHEMA = T.StructType(
    [
        T.StructField("class_id", T.IntegerType()),
        T.StructField("class_name", T.StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Path of a Parquet table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _is_table_name(spark: SparkSession, name: str) -> bool:
    """True for a catalog table name (no path separator and known to the catalog)."""
    if "/" in name or "\\" in name or name.endswith(".parquet"):
        return False
    return spark.catalog.tableExists(name)


def read_checked(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a catalog table or a Parquet path and project it to ``schema``.

    Every declared column must exist in the file; a missing one is an error,
    never a column of nulls. Extra columns are dropped and the declared column
    order is applied. Matching names keep their values; the cast only pins the
    declared type.
    """
    raw = spark.table(path) if _is_table_name(spark, path) else spark.read.parquet(path)
    present = {f.name: f for f in raw.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"{path}: missing required columns {missing}")
    cols = []
    for f in schema.fields:
        c = raw[f.name]
        if present[f.name].dataType != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def align_columns(df: DataFrame, like: DataFrame) -> DataFrame:
    """Project ``df`` to the columns of ``like``, by name and in ``like``'s order."""
    missing = [c for c in like.columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns {missing}")
    return df.select(*like.columns)


def union_periods(a: DataFrame, b: DataFrame, by_name: bool = True) -> DataFrame:
    """Append two periods of one table, keeping every row (no deduplication)."""
    return a.unionByName(b) if by_name else a.union(b)


def load_transactions(spark: SparkSession, hist_path: str, recent_path: str) -> DataFrame:
    """The unified transaction table: history rows, then the later extract aligned by name."""
    hist = read_checked(spark, hist_path, TXN_SCHEMA)
    recent = read_checked(spark, recent_path, TXN_SCHEMA)
    return union_periods(hist, align_columns(recent, hist))


def load_card_status(spark: SparkSession, hist_path: str, recent_path: str) -> DataFrame:
    """The unified card-status log: both logs appended by column position."""
    hist = read_checked(spark, hist_path, CARD_LOG_SCHEMA)
    recent = read_checked(spark, recent_path, CARD_LOG_SCHEMA)
    return union_periods(hist, recent, by_name=False)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> str:
    """Write a result table as Parquet, compressed well since jobs store whole tables of payments, and return its path."""
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
