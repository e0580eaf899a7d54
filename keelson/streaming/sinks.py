"""Sources and exactly-once sinks for the streaming jobs.

File sources read a table folder as it grows. Sinks are written from
``foreachBatch`` so that a micro-batch replayed after a failure or restart leaves
the same result:

* :func:`append_new` adds only rows whose key is not in the table yet (an anti-join
  restricted to the day partitions of the batch);
* :func:`upsert` replaces rows by key inside hash buckets of the table, keeping the
  newest row per key when an order is given.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions.exprs import utc_day
from keelson.sources.tables import same_days

END_OF_INPUT = "2100-01-01T00:00:00Z"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def remove_own(spark: SparkSession, path: str) -> None:
    """Deletes a staging folder this module created in the same batch."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Streams a table: a folder ``<root>/<name>`` of Parquet files, or the single
    file ``<root>/<name>.parquet``. The schema comes from the static table."""
    folder = os.path.join(root, name)
    single = os.path.join(root, f"{name}.parquet")
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_dir(spark, folder):
        schema = spark.read.parquet(folder).schema
        return reader.schema(schema).parquet(folder)
    if is_dir(spark, single):
        schema = spark.read.parquet(single).schema
        return reader.schema(schema).parquet(single)
    schema = spark.read.parquet(single).schema
    return reader.schema(schema).option("pathGlobFilter", f"{name}.parquet").parquet(root)


def with_end_marker(stream: DataFrame, control: str, ts_col: str) -> DataFrame:
    """Unions a control folder into the stream. At the end of a bounded input a single
    row with a far-future event time is written there, which moves the watermark past
    every open window (the final watermark of a bounded stream). Control rows carry
    NULL keys; :func:`before_end` removes them after the watermark. It filters on the
    event-time column, which keeps the filter above the watermark (a filter on other
    columns would be pushed into the scan and hide the marker from it)."""
    spark = stream.sparkSession
    schema = stream.schema
    if not exists(spark, control):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(control)
    ctl = spark.readStream.schema(schema).parquet(control)
    return stream.unionByName(ctl)


def before_end(ts_col: str):
    return F.col(ts_col) < F.to_timestamp(F.lit(END_OF_INPUT))


def write_end_marker(spark: SparkSession, control: str, schema, ts_col: str) -> None:
    row = spark.range(1).select(
        *[
            (F.to_timestamp(F.lit(END_OF_INPUT)) if f.name == ts_col else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
    row.write.mode("append").parquet(control)


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copies a folder with all it holds."""
    (fs, a), (to, b) = _fs(spark, source), _fs(spark, target)
    to.mkdirs(b.getParent())
    spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy(fs, a, to, b, False, spark.sparkContext._jsc.hadoopConfiguration())


def write_batch(rows: DataFrame, target: str, batch_id: int) -> None:
    """Writes a micro-batch to a partition of its own, which a replay of the batch replaces."""
    path = os.path.join(target, f"batch_id={batch_id}")
    rows.write.mode("overwrite").parquet(path)


def read_batches(spark: SparkSession, *targets: str) -> DataFrame:
    """All rows that :func:`write_batch` has written under ``targets``."""
    frames = [spark.read.parquet(t).drop("batch_id") for t in targets if exists(spark, t)]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def append_new(batch: DataFrame, target: str, key: str, ts_col: str) -> None:
    """Appends batch rows whose ``key`` is not yet in ``target`` (partitioned by UTC day of ``ts_col``)."""
    spark = batch.sparkSession
    rows = batch.dropDuplicates([key]).withColumn("day", utc_day(ts_col))
    if exists(spark, target):
        seen = same_days(spark.read.parquet(target), batch.select(utc_day(ts_col).alias("day"))).select("day", key)
        rows = rows.join(seen, ["day", key], "left_anti")
    rows.write.mode("append").partitionBy("day").parquet(target)


def upsert(batch: DataFrame, target: str, keys: list[str], order: list[str] | None = None, buckets: int = 16) -> None:
    """Replaces rows by key; with ``order``, the row with the greatest order wins, so an
    older row never replaces a newer one. Only the hash buckets the batch touches are
    rewritten (staged first, then swapped in with a dynamic partition overwrite)."""
    spark = batch.sparkSession
    if batch.isEmpty():
        return
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    new = batch.withColumn("_bucket", bucket)
    if exists(spark, target):
        touched = [r[0] for r in new.select("_bucket").distinct().collect()]
        old = spark.read.parquet(target).filter(F.col("_bucket").isin(touched))
        new = old.unionByName(new.select(*old.columns))
    if order:
        w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
        new = new.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")
    else:
        new = new.dropDuplicates(keys)
    staging = os.path.join(os.path.dirname(target.rstrip("/")), f"_staging-{uuid.uuid4().hex[:10]}")
    new.write.mode("overwrite").partitionBy("_bucket").parquet(staging)
    spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "_bucket"
    ).parquet(target)
    remove_own(spark, staging)


def read_upserted(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).drop("_bucket")
