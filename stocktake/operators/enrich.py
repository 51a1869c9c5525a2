"""Enrichment of visit lines with zip- and city-level public data.

Every join is a left outer equi-join against a lookup. The zip lookups are bounded by the
domain of five-digit zip codes (at most 100,000 keys), so the planner broadcasts them from
their file-size statistics and the visit rows never shuffle; with ``remove_incomplete`` the
following not-null filter lets Catalyst turn the outer joins into inner joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.functions.zips import zip_pad
from stocktake.operators.cleaning import ONE_HOT_COLUMNS, drop_incomplete

# Measures attached from each zip lookup.
FOOD_MEASURES = ("POP2010", "LAPOP1_10", "FD_ratio")
UNEMPLOYMENT_MEASURES = ("unemp_rate",)
DENSITY_MEASURES = ("dens_sq_mile", "land_sq_mile")
# Those that say something about a neighbourhood; the land area of a zip code does not.
PUBLIC_MEASURES = FOOD_MEASURES + UNEMPLOYMENT_MEASURES + ("dens_sq_mile",)
CRIME_MEASURES = ("violent_per_1k", "property_per_1k")


def zero_to_null(df: DataFrame, column: str = "dens_sq_mile") -> DataFrame:
    """A stored density of 0 (or -0, or NaN) means unknown: make it null."""
    c = F.col(column)
    return df.withColumn(column, F.when(F.isnan(c) | (c == 0), F.lit(None).cast("double"))
                         .otherwise(c))


def enrich_by_zip(visits: DataFrame, food: DataFrame, unemployment: DataFrame,
                  density: DataFrame, zip_col: str = "zip_code") -> DataFrame:
    """Attach food access, unemployment and density on the integer zip (left joins).

    Lookups must be keyed by ``zip_code``. A zip repeated in a lookup fans the visit row out,
    one copy per lookup row, as a join does.
    """
    out = visits
    for dim, measures in ((food, FOOD_MEASURES), (unemployment, UNEMPLOYMENT_MEASURES),
                          (density, DENSITY_MEASURES)):
        right = dim.select(F.col("zip_code").cast("int").alias("__zip"), *measures)
        out = out.join(right, F.col(zip_col) == F.col("__zip"), "left").drop("__zip")
    return zero_to_null(out)


def enrich_by_city(visits: DataFrame, crime: DataFrame, measures=CRIME_MEASURES) -> DataFrame:
    """Attach city-level crime rates on (state, city), compared exactly as stored."""
    right = crime.select(F.col("state").alias("__state"), F.col("city").alias("__city"), *measures)
    cond = (F.col("state") == F.col("__state")) & (F.col("city") == F.col("__city"))
    return visits.join(right, cond, "left").drop("__state", "__city")


def enrich_public(visits: DataFrame, food: DataFrame, unemployment: DataFrame,
                  density: DataFrame, crime: DataFrame | None = None,
                  include_crime: bool = False, remove_incomplete: bool = True) -> DataFrame:
    """Zip (and optionally city) enrichment, incomplete rows dropped, zip written as 5-char text."""
    out = enrich_by_zip(visits, food, unemployment, density)
    if include_crime:
        if crime is None:
            raise ValueError("include_crime=True needs the crime lookup")
        out = enrich_by_city(out, crime)
    if remove_incomplete:
        out = drop_incomplete(out, exempt=ONE_HOT_COLUMNS)
    return out.withColumn("zip_code", zip_pad("zip_code"))
