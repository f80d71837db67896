"""Writing reports as Parquet and CSV, and reading them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options used for writing and reading reports: RFC 4180 quoting, so a
# name holding commas or quotes survives the round trip.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}


def write_parquet(df: DataFrame, path: str, max_files: int = 8) -> None:
    """Overwrite `path` with the rows of `df` in at most `max_files` files.

    A round-robin repartition, not a coalesce, so the stage that computes the
    report keeps its full parallelism.
    """
    df.repartition(max_files).write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str, order=None, header_names=None) -> None:
    """Overwrite `path` with one CSV part file with a header row.

    For reports only: all rows go through one writer task. `order` sorts the
    rows; `header_names` maps column names to the header text.
    """
    out = df.orderBy(*order) if order else df
    if header_names:
        out = out.select(*[F.col(c).alias(header_names.get(c, c)) for c in df.columns])
    out.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType, header_names=None) -> DataFrame:
    """A saved CSV report read with its declared schema; header names mapped back."""
    file_schema = schema
    if header_names:
        file_schema = T.StructType(
            [T.StructField(header_names.get(f.name, f.name), f.dataType, f.nullable) for f in schema.fields]
        )
    df = spark.read.schema(file_schema).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(path)
    if header_names:
        df = df.toDF(*[f.name for f in schema.fields])
    return df


def union_parts(spark: SparkSession, paths, schema: T.StructType = None) -> DataFrame:
    """All rows of several saved Parquet folders together, duplicates kept.

    With `schema`, columns are read with those types, partition columns
    included (a folder `month=2024.01` then stays text).
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*paths)
