"""The table store: where jobs write their durable outputs.

Outputs are plain Parquet folders under one root (see
``ledgerline.session.store_root``). Replacing a table writes the new content
to a fresh folder and then points a small marker file at it, so a failed run
never leaves a half-written table behind and readers always see a complete
version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import store_root


def table_location(spark: SparkSession, name: str, store: str | None = None) -> str:
    return f"{store_root(spark, store)}/{name}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(hpath), "UTF-8"))
    try:
        line = reader.readLine()
    finally:
        reader.close()
    return line.strip() if line else None


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = _fs(spark, path)
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def current_version(spark: SparkSession, name: str, store: str | None = None) -> str | None:
    """Folder holding the live version of table ``name``, or None if absent."""
    base = table_location(spark, name, store)
    version = _read_text(spark, f"{base}/_CURRENT")
    return f"{base}/{version}" if version else None


def replace_table(df: DataFrame, name: str, store: str | None = None, fmt: str = "parquet",
                  options: dict | None = None) -> str:
    """Write ``df`` as the new version of table ``name`` and return its folder."""
    spark = df.sparkSession
    base = table_location(spark, name, store)
    version = f"v-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists").format(fmt)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(f"{base}/{version}")
    _write_text(spark, f"{base}/_CURRENT", version)
    return f"{base}/{version}"


def read_stored(spark: SparkSession, name: str, store: str | None = None) -> DataFrame | None:
    path = current_version(spark, name, store)
    return spark.read.parquet(path) if path else None


def append_table(df: DataFrame, name: str, store: str | None = None) -> None:
    """Append ``df`` to the append-only table ``name`` in a single write."""
    spark = df.sparkSession
    df.write.mode("append").parquet(f"{table_location(spark, name, store)}/data")


def read_appended(spark: SparkSession, name: str, store: str | None = None) -> DataFrame | None:
    fs, hpath = _fs(spark, f"{table_location(spark, name, store)}/data")
    if not fs.exists(hpath):
        return None
    return spark.read.parquet(f"{table_location(spark, name, store)}/data")


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def append_once(df: DataFrame, target: str, key: list[str]) -> DataFrame:
    """Append the rows of ``df`` whose ``key`` is not yet in ``target``, in one write.

    Each call writes one ``batch=<id>`` folder through Spark's commit
    protocol, so a failed job leaves nothing visible and a replay of the
    same rows finds their keys and writes nothing. Returns the rows this
    call wrote, read back from storage.
    """
    spark = df.sparkSession
    if path_exists(spark, target) and any(
            s.getPath().getName().startswith("batch=") for s in _list(spark, target)):
        # With its schema named, a folder that a failed write left empty does no harm.
        existing = spark.read.schema(df.schema).parquet(target).select(*key).distinct()
        df = df.join(existing, key, "left_anti")
    batch = f"{target.rstrip('/')}/batch={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(batch)
    return spark.read.parquet(batch)


def _list(spark: SparkSession, path: str):
    fs, hpath = _fs(spark, path)
    return list(fs.listStatus(hpath))


def read_target(spark: SparkSession, target: str) -> DataFrame | None:
    """All rows appended to ``target`` so far, or None when nothing was appended."""
    if not path_exists(spark, target) or not any(
            s.getPath().getName().startswith("batch=") for s in _list(spark, target)):
        return None
    return spark.read.parquet(target).drop("batch")
