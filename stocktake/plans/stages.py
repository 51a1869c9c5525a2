"""Shared pipeline stages built from the Parquet tables in one folder.

A :class:`Stages` object builds each stage once per job: the one-hot levels are learned by a
single small aggregate, and the store- and visit-level frames that several actions of a job
reuse are persisted (they are far smaller than the line-level data). Visits and their lags come
from one summary of the lines by visit and zip code, so that lines are read and cleaned once for both.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.operators.cleaning import describe_visits, one_hot_levels, typed_visits
from stocktake.operators.enrich import enrich_public
from stocktake.operators.lags import LAG_TARGETS, lag_name, visit_lag
from stocktake.operators.profiles import store_table, visit_rollup
from stocktake.sources import tables

SPLIT_DATE = "2017-10-01 00:00:00"
CATEGORY_KEYS = ("address1", "item_category")
STORE_KEYS = ("address1",)


class Stages:
    """Lazily built stages of one job over the tables in ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str, lag_path: str | None = None,
                 cadence_divisor: str = "visits"):
        self.spark = spark
        self.base_dir = base_dir
        self.lag_path = lag_path
        self.cadence_divisor = cadence_divisor

    @cached_property
    def levels(self) -> dict:
        return one_hot_levels(tables.scan_visits(self.spark, self.base_dir))

    @cached_property
    def typed(self) -> DataFrame:
        """Cleaned visit lines without indicators and epoch seconds, which few jobs need."""
        return typed_visits(tables.scan_visits(self.spark, self.base_dir))

    @cached_property
    def clean(self) -> DataFrame:
        """Cleaned visit lines."""
        return describe_visits(self.typed, self.levels)

    def enrich(self, rows: DataFrame, include_crime: bool = False,
               remove_incomplete: bool = True) -> DataFrame:
        s, b = self.spark, self.base_dir
        return enrich_public(rows, tables.scan_food_access(s, b), tables.scan_unemployment(s, b),
                             tables.scan_density(s, b),
                             tables.scan_crime(s, b) if include_crime else None,
                             include_crime=include_crime, remove_incomplete=remove_incomplete)

    @cached_property
    def enriched(self) -> DataFrame:
        """Clean visit lines with zip-level public data (incomplete rows dropped)."""
        return self.enrich(self.clean)

    @cached_property
    def visits(self) -> DataFrame:
        """Clean lines summed up by store, visit and zip code: mean losses and the number of ``lines`` (persisted)."""
        return self.typed.groupBy(*STORE_KEYS, "visit_date", "zip_code").agg(
            *[F.avg(target).alias(target) for target in LAG_TARGETS], F.count(F.lit(1)).alias("lines")
        ).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def stores(self) -> DataFrame:
        """The store table (persisted: one row per store)."""
        return store_table(self.enrich(self.typed), tables.scan_store_sites(self.spark, self.base_dir),
                           cadence_divisor=self.cadence_divisor).persist(StorageLevel.MEMORY_AND_DISK)

    def lag(self, keys, suffix: str, columns=None) -> DataFrame:
        """Enriched lines with both targets lagged over all clean lines, without indicators and epoch seconds.

        If few ``columns`` of the lines are enough, these are persisted, so that lines are cleaned once for
        their lags and for themselves.
        """
        lines = self.typed
        if columns is not None:
            needed = dict.fromkeys([*keys, "visit_date", "zip_code", *LAG_TARGETS, *columns])
            lines = lines.select(*needed).persist(StorageLevel.MEMORY_AND_DISK)
        return visit_lag(lines, keys, suffix=suffix, rows=self.enrich(lines))

    def _describe(self, lagged: DataFrame) -> DataFrame:
        """Lagged lines with all columns: those of clean lines, then the lags, then the public data."""
        first = self.clean.columns
        added = sorted((c for c in lagged.columns if c not in first), key=lambda c: "_lag" not in c)
        return describe_visits(lagged, self.levels).select(*first, *added)

    @cached_property
    def lagged_by_category(self) -> DataFrame:
        """Enriched clean lines with both targets lagged per (store, category)."""
        return self._describe(self.lag(CATEGORY_KEYS, "_by_cat"))

    @cached_property
    def lagged_by_store(self) -> DataFrame:
        """Enriched clean lines with both targets lagged per store (reused from ``lag_path`` when saved there)."""
        return tables.load_or_compute(
            self.spark, self.lag_path,
            lambda: self._describe(visit_lag(self.visits, STORE_KEYS, suffix="_by_store", rows=self.enrich(self.typed),
                                             weight="lines")))

    @cached_property
    def rollup(self) -> DataFrame:
        """Store-visit rows (persisted: one row per store visit)."""
        return visit_rollup(self.lagged_by_store).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def visit_losses(self) -> DataFrame:
        """Store-visit rows with their losses and lags only (persisted)."""
        lagged = visit_lag(self.visits, STORE_KEYS, suffix="_by_store", rows=self.enrich(self.visits), weight="lines")
        lags = [lag_name(target, p, "_by_store") for p in (1, 2) for target in LAG_TARGETS]
        return visit_rollup(lagged.select(*STORE_KEYS, "visit_date", *LAG_TARGETS, *lags, "lines"),
                            weight="lines").persist(StorageLevel.MEMORY_AND_DISK)


def typed(spark: SparkSession, base_dir: str) -> DataFrame:
    return Stages(spark, base_dir).typed


def clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return Stages(spark, base_dir).clean


def enrich(spark: SparkSession, base_dir: str, rows: DataFrame, include_crime: bool = False,
           remove_incomplete: bool = True) -> DataFrame:
    return Stages(spark, base_dir).enrich(rows, include_crime, remove_incomplete)


def enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    return Stages(spark, base_dir).enriched


def stores(spark: SparkSession, base_dir: str, cadence_divisor: str = "visits") -> DataFrame:
    return Stages(spark, base_dir, cadence_divisor=cadence_divisor).stores


def lagged_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return Stages(spark, base_dir).lagged_by_category


def lagged_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return Stages(spark, base_dir).lagged_by_store


def rollup(spark: SparkSession, base_dir: str, lag_path: str | None = None) -> DataFrame:
    return Stages(spark, base_dir, lag_path=lag_path).rollup
