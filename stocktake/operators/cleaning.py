"""Cleaning of raw visit lines.

``typed_visits`` parses the five dates, marks the identifier columns as text, derives the integer
zip, computes the per-day targets from the elapsed days since the previous visit, drops
redundant columns, and drops incomplete rows. ``describe_visits`` adds what follows from these
columns alone: the dates' epoch seconds, and indicators of category and chain. ``clean_visits`` does
both. Each step is a narrow projection or filter with no shuffle; the one-hot levels are learned by
a small aggregate (or passed in). Jobs that shuffle lines do so between the two steps, as
the described lines are twice as wide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktake.functions.dates import DATE_COLUMNS, elapsed_days, epoch_seconds, parse_timestamp
from stocktake.functions.roles import EPOCH, IDENTIFIER, INDICATOR, VISIT_IDENTIFIERS
from stocktake.functions.zips import zip_prefix as zip_prefix_expr

# Columns removed after cleaning: a copy of address2, the postal code (replaced by zip_code),
# two constant columns and a copy of visit_date.
REDUNDANT_COLUMNS = ("address3", "postal_code", "duration", "dist_customer_id",
                     "POG_version_timestamp")

# Columns one-hot encoded; the text column itself is kept.
ONE_HOT_COLUMNS = ("item_category", "customer_id")

# Targets: loss per day since the previous visit.
RATE_TARGETS = {"qty_shrink": "qty_shrink_per_day", "shrink_value": "shrink_value_per_day"}

# A one-hot source column may hold at most this many levels; more means a wrong column.
MAX_ONE_HOT_LEVELS = 10_000


def parse_timestamps(df: DataFrame, columns=DATE_COLUMNS) -> DataFrame:
    """Replace each date string column by a zone-free timestamp cut to whole seconds.

    The columns are parsed as one array, since code that spells out all forms for each of them is too long
    for the JVM to compile.
    """
    present = [c for c in columns if c in df.columns]
    if not present:
        return df
    parsed = df.withColumn("__dates", F.transform(F.array(*present), parse_timestamp))
    return parsed.withColumns({c: F.col("__dates")[i] for i, c in enumerate(present)}).drop("__dates")


def add_epoch_seconds(df: DataFrame, columns=DATE_COLUMNS) -> DataFrame:
    """Add ``<col>_int``: exact whole seconds since 1970-01-01 00:00:00 for each timestamp."""
    names = {f"{c}_int": epoch_seconds(c) for c in columns if c in df.columns}
    return _tag(df.withColumns(names), list(names), EPOCH)


def _tag(df: DataFrame, columns, role: str) -> DataFrame:
    for c in columns:
        df = df.withMetadata(c, {"role": role})
    return df


def cast_identifiers(df: DataFrame, columns=VISIT_IDENTIFIERS) -> DataFrame:
    """Cast identifier columns to text and tag them so they are never scaled or modelled."""
    present = [c for c in columns if c in df.columns]
    return _tag(df.withColumns({c: F.col(c).cast("string") for c in present}), present, IDENTIFIER)


def add_zip_code(df: DataFrame, postal_col: str = "postal_code") -> DataFrame:
    """Add the integer ``zip_code`` from the first five characters of the postal code."""
    return df.withColumn("zip_code", zip_prefix_expr(postal_col))


def add_rates(df: DataFrame, date_col: str = "visit_date",
              prev_col: str = "prev_visit_date") -> DataFrame:
    """Add ``qty_shrink_per_day`` and ``shrink_value_per_day``.

    The divisor is the floor of elapsed days since the previous visit; a zero (or unknown)
    gap gives null, and a negative gap keeps its sign.
    """
    days = elapsed_days(prev_col, date_col)
    return df.withColumns({out: F.try_divide(F.col(src), days) for src, out in RATE_TARGETS.items()})


def drop_redundant(df: DataFrame, columns=REDUNDANT_COLUMNS) -> DataFrame:
    return df.drop(*[c for c in columns if c in df.columns])


def indicator_name(col: str, level: str) -> str:
    """Name of a level's indicator; dots would read as struct fields and become underscores."""
    return f"{col}_{level}".replace(".", "_")


def one_hot_levels(df: DataFrame, columns=ONE_HOT_COLUMNS,
                   max_levels: int = MAX_ONE_HOT_LEVELS) -> dict[str, list[str]]:
    """Learn the sorted non-null levels of each one-hot column with one small aggregate.

    The aggregate is partial per partition, so only distinct levels cross the network, and
    the number collected is capped: more than ``max_levels`` levels raises.
    """
    stacked = None
    for c in columns:
        part = df.select(F.lit(c).alias("col"), F.col(c).cast("string").alias("level")) \
            .where(F.col("level").isNotNull())
        stacked = part if stacked is None else stacked.unionByName(part)
    rows = stacked.distinct().limit(max_levels * len(columns) + 1).collect()
    levels: dict[str, list[str]] = {c: [] for c in columns}
    for r in rows:
        levels[r["col"]].append(r["level"])
    for c, lv in levels.items():
        if len(lv) > max_levels:
            raise ValueError(f"{c} has more than {max_levels} levels; not a category column")
        lv.sort()
    return levels


def one_hot(df: DataFrame, levels: dict[str, list[str]]) -> DataFrame:
    """Add one 0/1 byte column ``<col>_<level>`` per learned level; the text column is kept.

    A null or unseen value gives all-zero indicators.
    """
    new = {}
    for c, lv in levels.items():
        names: dict[str, list[str]] = {}
        for level in lv:
            names.setdefault(indicator_name(c, level), []).append(level)
        for name, own in names.items():
            new[name] = F.coalesce(F.col(c).isin(own).cast("byte"), F.lit(0).cast("byte"))
    return _tag(df.withColumns(new), list(new), INDICATOR)


def complete_rows(columns) -> Column:
    """Predicate true when every listed column is non-null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_incomplete(df: DataFrame, exempt=ONE_HOT_COLUMNS) -> DataFrame:
    """Drop rows with a null in any column except the ``exempt`` ones.

    One-hot source columns are exempt: a row with an unknown category keeps all-zero
    indicators and still groups (as null) in lags.
    """
    return df.where(complete_rows([c for c in df.columns if c not in exempt]))


def keep_complete(df: DataFrame, derived, exempt=ONE_HOT_COLUMNS) -> DataFrame:
    """Same rows as :func:`drop_incomplete`, evaluating each ``derived`` column only once.

    A plain filter is pushed below the projection that derives the columns, so every
    derived expression (date parsing above all) would run twice: once in the filter and
    once in the projection. Emitting the derived columns of each complete row as a one-element
    array and exploding it keeps the test and the values in one evaluation. Stored columns are
    tested first, by a filter that saves deriving anything for rows without them.
    """
    stored = [c for c in df.columns if c not in derived]
    complete = F.when(complete_rows(derived), F.array(F.struct(*derived)))
    return (df.where(complete_rows([c for c in stored if c not in exempt]))
            .select(*stored, F.inline(complete)).select(*df.columns))


def typed_visits(visits: DataFrame, remove_incomplete: bool = True) -> DataFrame:
    """Raw visit lines with typed dates and zip and losses per day, without redundant columns."""
    out = (visits
           .transform(parse_timestamps)
           .transform(cast_identifiers)
           .transform(add_zip_code)
           .transform(add_rates)
           .transform(drop_redundant))
    if remove_incomplete:
        out = keep_complete(out, [c for c in out.columns if c in (*DATE_COLUMNS, "zip_code", *RATE_TARGETS.values())])
    return out


def describe_visits(typed: DataFrame, levels: dict[str, list[str]]) -> DataFrame:
    """Add the epoch seconds of the dates, and the indicators of category and chain."""
    derived = ("zip_code", *RATE_TARGETS.values())
    out = one_hot(add_epoch_seconds(typed), levels)
    first = [c for c in typed.columns if c not in derived]
    return out.select(*first, *[f"{c}_int" for c in DATE_COLUMNS if c in first], *derived, *[
        c for c in out.columns if c not in typed.columns and c.removesuffix("_int") not in DATE_COLUMNS])


def clean_visits(visits: DataFrame, levels: dict[str, list[str]] | None = None,
                 remove_incomplete: bool = True) -> DataFrame:
    """Full cleaning of raw visit lines (see module docstring).

    ``levels`` are the one-hot levels; when None they are learned from ``visits`` before any
    row is dropped.
    """
    if levels is None:
        levels = one_hot_levels(visits)
    return describe_visits(typed_visits(visits, remove_incomplete), levels)
