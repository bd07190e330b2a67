"""Session settings and the shared scratch location.

All jobs assume a UTC session time zone (wall-clock timestamps are
TIMESTAMP_NTZ and must never shift) and adaptive query execution, which
re-plans joins at runtime: it turns a join into a broadcast only after
measuring that a side is small, coalesces tiny shuffle partitions and
splits skewed ones.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "tripstar",
                extra_conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Warehouses made by whole-table jobs and stream checkpoints live under it,
    so they survive the loss of any executor. A session on one machine that
    has no checkpoint directory gets a temporary one; on a cluster that would
    break, so there it is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.split("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tripstar-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def fresh_folder(spark: SparkSession, kind: str) -> str:
    """A new, unique folder under the scratch root for one run of a job."""
    return f"{scratch_root(spark)}/{kind}-{uuid.uuid4().hex[:12]}"


def stored(spark: SparkSession, df: DataFrame, kind: str) -> DataFrame:
    """The rows written to a new folder of the shared checkpoint storage and read back.

    Cuts the lineage: a lost executor costs only the reading of its files.
    """
    path = fresh_folder(spark, kind)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_together(spark: SparkSession, tables: list[DataFrame], kind: str) -> list[DataFrame]:
    """Each table as `stored` gives it, written side by side, so that the last tasks of one leave no core idle."""
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        return list(pool.map(lambda df: stored(spark, df, kind), tables))


@contextmanager
def staged_folder(spark: SparkSession, df: DataFrame, kind: str, by: tuple[str, ...] = ()) -> Iterator[str]:
    """A new folder of the shared checkpoint storage with the rows, partitioned by the columns `by`; removed after the with block."""
    path = fresh_folder(spark, kind)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    try:
        df.write.partitionBy(*by).parquet(path)
        yield path
    finally:
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def staged(spark: SparkSession, df: DataFrame, kind: str) -> Iterator[DataFrame]:
    """The rows as `stored` gives them, for use inside a with block; the new folder is removed after it."""
    with staged_folder(spark, df, kind) as path:
        yield spark.read.schema(df.schema).parquet(path)
