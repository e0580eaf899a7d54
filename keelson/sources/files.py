"""File sources and sinks: delivered CSV files and headered CSV splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, infer: bool = False) -> DataFrame:
    """A headered CSV folder or file. Pass ``schema`` in production; ``infer`` costs a
    pass over the data to guess the column types."""
    reader = spark.read.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv_splits(df: DataFrame, path: str, split: str = "split") -> None:
    """One headered CSV folder per split value (``<path>/split=<value>/``), replacing old output."""
    df.write.mode("overwrite").partitionBy(split).option("header", True).csv(path)


def read_deliveries(spark: SparkSession, path: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """(rows with the columns of ``schema``, rejected lines) of delivered CSV files.

    Each file names its columns in a header line, in any order. A quoted field may hold
    line breaks; quotes within it are doubled. An empty field is an empty text or a missing
    number. Lines with too few or too many fields, with a value that its column can't hold,
    or from a file without a full header come back as (file, line, reason).
    """
    places = [f"c{i}" for i in range(len(schema))]
    raw = (
        spark.read.options(multiLine=True, escape='"', lineSep="\n", columnPruning=False, columnNameOfCorruptRecord="malformed")
        .schema(", ".join(f"{c} string" for c in [*places, "malformed"])).csv(path)
        .select("*", F.array(*places).alias("fields"), F.col("_metadata.file_path").alias("file")))
    names = F.transform("fields", lambda c: F.trim(F.regexp_replace(c, "[\r\ufeff]", "")))
    marked = raw.withColumn("header", F.when(
        F.array_sort(names) == F.array(*[F.lit(n) for n in sorted(schema.names)]), names))
    headers = marked.filter("header IS NOT NULL").groupBy("file").agg(F.first("header").alias("names"))
    lines = marked.filter("header IS NULL").join(headers, "file", "left").withColumn("named", F.map_from_arrays("names", "fields"))

    def value(field):
        text = F.try_element_at("named", F.lit(field.name))
        if field.dataType == StringType():
            return F.coalesce(text, F.lit(""))
        return F.trim(F.regexp_replace(text, "\r", "")).try_cast(field.dataType)

    typed = lines.select("*", F.struct(*[value(f).alias(f.name) for f in schema]).alias("row"))
    unfit = [F.when(F.try_element_at("named", F.lit(f.name)).isNotNull() & F.col("row")[f.name].isNull(), F.lit(f"bad {f.name}"))
             for f in schema]
    checked = typed.withColumn("reason", F.coalesce(
        F.when(F.col("names").isNull(), F.lit("no header")), F.when(F.col("malformed").isNotNull(), F.lit("wrong number of fields")),
        *unfit))
    rejected = checked.filter("reason IS NOT NULL").select(
        "file", F.coalesce("malformed", F.concat_ws(",", "fields")).alias("line"), "reason")
    return checked.filter("reason IS NULL").select("row.*"), rejected
