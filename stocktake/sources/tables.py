"""Scans of the visit fact and the public lookups, and persistence of derived stages.

All table I/O is Parquet. Scans return lazy DataFrames so that Catalyst can prune columns
and push filters into the Parquet reader; NaN is turned into null on ingest because NaN
poisons averages and compares greater than every number.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocktake.functions.dates import DATE_COLUMNS
from stocktake.session import checkpoint_dir

VISIT_TABLE = "visit_lines"
STORE_SITES = "store_sites"
FOOD_ACCESS = "food_access"
UNEMPLOYMENT = "unemployment"
POP_DENSITY = "pop_density"
CRIME_RATES = "crime_rates"

# Columns the cleaning stage cannot do without.
REQUIRED_VISIT_COLUMNS = ("line_id", "address1", "postal_code", "customer_id", "item_category",
                          "qty_shrink", "shrink_value") + DATE_COLUMNS


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every floating-point column."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def require_columns(df: DataFrame, required, what: str = "input") -> None:
    """Fail early, naming the columns, when ``df`` lacks any required column."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required columns: {missing}")


def scan_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """The visit fact (one row per store, visit and item), NaN as null."""
    df = read_table(spark, base_dir, VISIT_TABLE)
    require_columns(df, REQUIRED_VISIT_COLUMNS, VISIT_TABLE)
    return nan_to_null(df)


def scan_food_access(spark: SparkSession, base_dir: str) -> DataFrame:
    return nan_to_null(read_table(spark, base_dir, FOOD_ACCESS)
                       .select("zip_code", "POP2010", "LAPOP1_10", "FD_ratio"))


def scan_unemployment(spark: SparkSession, base_dir: str) -> DataFrame:
    return nan_to_null(read_table(spark, base_dir, UNEMPLOYMENT)
                       .select(F.col("zip").alias("zip_code"), "unemp_rate"))


def scan_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Density keyed by zip; values as stored (0 still means unknown here)."""
    return nan_to_null(read_table(spark, base_dir, POP_DENSITY)
                       .select(F.col("zcta").alias("zip_code"), "dens_sq_mile", "land_sq_mile"))


def scan_crime(spark: SparkSession, base_dir: str) -> DataFrame:
    return nan_to_null(read_table(spark, base_dir, CRIME_RATES))


def scan_store_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    return nan_to_null(read_table(spark, base_dir, STORE_SITES))


def scan_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three zip-level lookups stacked under one ``zip_code`` column with their source.

    Every input row is kept (repeated zips included). Measures of the other sources are
    null on a row; values are unchanged, so a density of 0 stays 0 here.
    """
    dbl = T.DoubleType()
    none = F.lit(None).cast(dbl)
    food = scan_food_access(spark, base_dir).select(
        F.lit("food_access").alias("source"), F.col("zip_code").cast("bigint").alias("zip_code"),
        "POP2010", "LAPOP1_10", "FD_ratio", none.alias("unemp_rate"), none.alias("dens_sq_mile"))
    unemp = scan_unemployment(spark, base_dir).select(
        F.lit("unemployment").alias("source"), F.col("zip_code").cast("bigint").alias("zip_code"),
        none.alias("POP2010"), none.alias("LAPOP1_10"), none.alias("FD_ratio"), "unemp_rate",
        none.alias("dens_sq_mile"))
    dens = scan_density(spark, base_dir).select(
        F.lit("pop_density").alias("source"), F.col("zip_code").cast("bigint").alias("zip_code"),
        none.alias("POP2010"), none.alias("LAPOP1_10"), none.alias("FD_ratio"),
        none.alias("unemp_rate"), "dens_sq_mile")
    return food.unionByName(unemp).unionByName(dens)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` as Parquet and return the re-read table.

    Re-reading cuts the lineage: later stages start from the written files, so a lost
    executor never forces the upstream stages to run again.
    """
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether Spark has finished writing the table at ``path``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))


def finished_attempt(spark: SparkSession, path: str, last: str = "") -> str | None:
    """The newest folder within ``path`` in which a run has finished writing its ``last`` table, if any."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    attempts = [(f.getModificationTime(), f.getPath().toString()) for f in system.listStatus(folder)] \
        if system.exists(folder) else []
    return next((found for _, found in sorted(attempts, reverse=True) if is_complete(spark, os.path.join(found, last))), None)


def new_attempt(path: str) -> str:
    """A new folder within ``path``, so that no run touches what another one has written."""
    return os.path.join(path, uuid.uuid4().hex)


def load_or_compute(spark: SparkSession, path: str | None, compute) -> DataFrame:
    """Reuse the stage saved within ``path`` if one was written completely; else compute and save it.

    ``compute`` is a zero-argument callable returning a DataFrame. With ``path`` None the
    stage is simply computed. Unfinished attempts are left alone.
    """
    if path is None:
        return compute()
    found = finished_attempt(spark, path)
    return spark.read.parquet(found) if found else write_table(compute(), new_attempt(path))


#: Part of every stage's key. Raise it when a change to the code alters what saved stages hold.
STAGE_VERSION = 2


def stage_path(spark: SparkSession, base_dir: str, stage: str, names=(VISIT_TABLE, FOOD_ACCESS, UNEMPLOYMENT,
                                                                     POP_DENSITY, STORE_SITES)) -> str:
    """Folder in shared storage for a stage made from the tables as they are now.

    Its name holds a digest of the tables' files (path, size, time of change) and of STAGE_VERSION, so
    that a stage saved from other or older tables, or by older code, is never found.
    """
    jvm, found = spark.sparkContext._jvm, [("version", STAGE_VERSION, 0)]
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
        while files.hasNext():
            status = files.next()
            found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    digest = hashlib.sha256(repr(sorted(found)).encode()).hexdigest()[:24]
    return f"{checkpoint_dir(spark)}/{stage}-{digest}"
