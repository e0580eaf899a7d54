"""Reading the platform's tables and writing the tables the jobs produce.

A table folder holds one Parquet dataset per table (``<root>/<name>.parquet``).
Jobs that record something (runs, registry stages, deployments, alerts) append to
their own copy of the table under an output folder; :class:`Store` reads the
original and the appended rows as one table, so later steps see earlier ones.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORKSPACE_CONF = "spark.keelson.workspace"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet`` (a file or a folder), or a folder ``<root>/<name>``."""
    path = os.path.join(root, f"{name}.parquet")
    if not _exists(spark, path) and _exists(spark, os.path.join(root, name)):
        path = os.path.join(root, name)
    return spark.read.parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A local session without that setting gets a folder of its own, made once per
    session; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="keelson-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def workspace(spark: SparkSession) -> str:
    """Output folder for written tables: ``spark.keelson.workspace`` or a folder
    under the checkpoint directory."""
    configured = spark.conf.get(WORKSPACE_CONF, None)
    if configured:
        return configured
    root = checkpoint_root(spark)
    path = os.path.join(root, "keelson-workspace")
    spark.conf.set(WORKSPACE_CONF, path)
    return path


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the workspace for one run of one job."""
    return os.path.join(workspace(spark), "runs", f"{purpose}-{uuid.uuid4().hex[:12]}")


def written_once(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the workspace and read back, for results that several later steps read."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Store:
    """The platform tables of one folder, plus the rows jobs appended under ``out``.

    Without ``out`` a new folder is taken, so one run's records never leak into another
    run's reads; pass the same ``out`` to chain runs on one store.
    """

    def __init__(self, spark: SparkSession, root: str, out: str | None = None):
        self.spark = spark
        self.root = root
        self.out = out or fresh_folder(spark, "tables")

    def base(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def appended_path(self, name: str) -> str:
        return os.path.join(self.out, name)

    def read(self, name: str) -> DataFrame:
        df = self.base(name)
        path = self.appended_path(name)
        if _exists(self.spark, path):
            extra = self.spark.read.schema(df.schema).parquet(path)
            df = df.unionByName(extra)
        return df

    def append(self, name: str, rows: DataFrame) -> None:
        schema = self.base(name).schema
        aligned = rows.select([rows[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        aligned.write.mode("append").parquet(self.appended_path(name))

    def write(self, name: str, rows: DataFrame, partition_by: list[str] | None = None, fmt: str = "parquet") -> str:
        path = os.path.join(self.out, name)
        w = rows.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.format(fmt).save(path)
        return path

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.out, name))


def same_days(table: DataFrame, rows: DataFrame) -> DataFrame:
    """``table``, partitioned by ``day``, cut to the days of ``rows``, so that only their folders are read."""
    days = [r["day"] for r in rows.select("day").filter("day IS NOT NULL").distinct().collect()]
    return table.filter(F.col("day").isin(days))
