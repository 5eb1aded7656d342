"""Session helpers: local sessions for tests and tools, shared work folders, guarded broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Largest number of rows a side table may hold before a join stops broadcasting it.
DEFAULT_BROADCAST_ROWS = 2_000_000


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "dualclock") -> SparkSession:
    """A local session with the settings the library is tested with (UI off, AQE on)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in local Python workers that were started without it on their path.

    On a cluster the package is installed on the executors like any other
    dependency; a local session gets a zip of the package through
    ``addPyFile`` once per application.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not sc.master.startswith("local"):
        return
    import os
    import zipfile

    pkg = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg)
    target = os.path.join(tempfile.mkdtemp(prefix="dualclock-py-"), "dualclock.zip")
    with zipfile.ZipFile(target, "w") as z:
        for folder, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, root))
    sc.addPyFile(target)
    _SHIPPED.add(app)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``).

    When the session names none, a local session gets a fresh folder of its own;
    a cluster session must name a shared one, because a machine-local folder
    would be lost with its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="dualclock-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder for a job's written tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/out/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and cut its lineage with a reliable checkpoint."""
    checkpoint_root(df.sparkSession)
    # Persist first so the checkpoint writes the computed partitions instead of computing them twice.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out
