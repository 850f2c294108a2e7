"""Session settings and lineage helpers shared by the jobs."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STORE_CONF = "spark.ledgerline.store"


def build_session(master: str = "local[*]", app_name: str = "ledgerline", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, and skew-join splitting protects the joins keyed by item name, where
    one product can hold a large share of the rows. The session time zone is
    pinned to UTC so that dates never shift.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:  # otherwise the cluster's own setting holds
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def store_root(spark: SparkSession, store: str | None = None) -> str:
    """Folder of the table store: the argument, else the session setting
    ``spark.ledgerline.store``, else a ``ledgerline`` folder in the warehouse."""
    if store:
        return store.rstrip("/")
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return warehouse.rstrip("/") + "/ledgerline"


def place_for(spark: SparkSession, table: str, folder: str, store: str | None = None) -> str:
    """Where ``table`` made from the inputs in ``folder`` lies in the store; the same on every run."""
    return f"{store_root(spark, store)}/{table}/{hashlib.md5(folder.rstrip('/').encode()).hexdigest()}"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    return spark.sparkContext.getCheckpointDir()


def cut_lineage(df: DataFrame, spark: SparkSession, label: str, store: str | None = None) -> DataFrame:
    """Materialise ``df`` in shared storage so later stages do not replay its lineage.

    Uses ``checkpoint()`` when the session names a checkpoint folder; otherwise
    the frame is written as a Parquet table under the store's scratch area and
    read back. Either way the data sit in reliable storage, so a lost executor
    costs a re-read rather than a recomputation of every earlier round.
    """
    if checkpoint_dir(spark):
        saved = df.checkpoint(eager=True)
        # Fresh column identities, so the saved frame can be joined back to frames it came from.
        return saved.select([F.col(f"`{c}`").alias(c) for c in saved.columns])
    path = f"{store_root(spark, store)}/_scratch/{label}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
