"""Store and visit profiles: aggregates over enriched visit lines.

Store-level figures are computed in two steps: first per visit ``(address1, visit_date)``,
then per store. The first step spreads even a very busy store over its many visits and
aggregates partially before the shuffle; the second works on one small row per visit.
No step counts distinct values over a whole store, which would pull a hot store into one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktake.functions.dates import SECONDS_PER_DAY, seconds_between
from stocktake.functions.roles import EPOCH, INDICATOR, MEASURE, role_of
from stocktake.operators.lags import mean

STORE_KEY = "address1"
DATE_KEY = "visit_date"

# Store-table means over item rows.
STORE_MEANS = ("qty_shrink_per_day", "shrink_value_per_day", "POP2010", "FD_ratio",
               "unemp_rate", "dens_sq_mile")

# Store attributes dropped when joined to the store table.
DROPPED_SITE_COLUMNS = ("latitude", "longitude")


def visit_stats(df: DataFrame, means=STORE_MEANS, count_col: str = "qty_shrink_per_day",
                store_col: str = STORE_KEY, date_col: str = DATE_KEY) -> DataFrame:
    """One row per visit: sums and non-null counts of ``means`` and the visit's item count."""
    aggs = []
    for m in means:
        aggs += [F.sum(m).alias(f"__sum_{m}"), F.count(m).alias(f"__n_{m}")]
    aggs.append(F.count(count_col).alias("__items"))
    return df.groupBy(store_col, date_col).agg(*aggs)


def store_profile(df: DataFrame, means=STORE_MEANS, cadence_divisor: str = "visits",
                  store_col: str = STORE_KEY, date_col: str = DATE_KEY) -> DataFrame:
    """Per store: item-row means, avg_UPC_per_visit, days_between_visits and last_visit.

    ``avg_UPC_per_visit`` averages, over the store's visits, the number of rows with a
    non-null ``qty_shrink_per_day`` (repeats count; not distinct UPCs).
    ``days_between_visits`` is floor((last - first) seconds / 86400) divided by the number of
    visits (``cadence_divisor='visits'``) or by the number of gaps (``'gaps'``, one visit
    gives null there); one visit gives 0 with the default.
    """
    if cadence_divisor not in ("visits", "gaps"):
        raise ValueError("cadence_divisor must be 'visits' or 'gaps'")
    per_visit = visit_stats(df, means, store_col=store_col, date_col=date_col)
    aggs = [(F.sum(f"__sum_{m}") / F.sum(f"__n_{m}")).alias(m) for m in means]
    aggs += [F.avg("__items").alias("avg_UPC_per_visit"),
             F.min(date_col).alias("__first"), F.max(date_col).alias("last_visit"),
             F.count(F.lit(1)).alias("__visits")]
    per_store = per_visit.groupBy(store_col).agg(*aggs)
    span_days = F.floor(seconds_between("__first", "last_visit") / F.lit(SECONDS_PER_DAY))
    divisor = F.col("__visits") if cadence_divisor == "visits" else F.col("__visits") - 1
    return (per_store
            .withColumn("days_between_visits", F.try_divide(span_days.cast("double"), divisor))
            .select(store_col, *means, "avg_UPC_per_visit", "days_between_visits", "last_visit"))


def store_profile_as_of(df: DataFrame, means=STORE_MEANS, store_col: str = STORE_KEY, date_col: str = DATE_KEY) -> DataFrame:
    """The store profile as it was before each visit: one row per store and visit.

    ``n_visits`` counts the earlier visits; the other columns are those of :func:`store_profile` over the rows of
    these visits, null where there are none. The running sums go over one small row per visit, and no later row can
    change an earlier one.
    """
    earlier = Window.partitionBy(store_col).orderBy(date_col).rowsBetween(Window.unboundedPreceding, -1)
    first, last, visits = F.min(date_col).over(earlier), F.max(date_col).over(earlier), F.count(F.lit(1)).over(earlier)
    span_days = F.floor(seconds_between(first, last) / F.lit(SECONDS_PER_DAY)).cast("double")
    return visit_stats(df, means, store_col=store_col, date_col=date_col).select(
        store_col, date_col, visits.alias("n_visits"),
        *[F.try_divide(F.sum(f"__sum_{m}").over(earlier), F.sum(f"__n_{m}").over(earlier)).alias(m) for m in means],
        F.avg("__items").over(earlier).alias("avg_UPC_per_visit"),
        F.try_divide(span_days, visits).alias("days_between_visits"), last.alias("last_visit"))


def join_store_attributes(stores: DataFrame, sites: DataFrame,
                          store_col: str = STORE_KEY) -> DataFrame:
    """Left-join store attributes; latitude and longitude are dropped if present.

    Store sites hold one row per store; both sides are store-sized, so this is a plain
    shuffle join that adaptive execution turns into a broadcast when a side is small.
    """
    keep = [c for c in sites.columns if c not in DROPPED_SITE_COLUMNS]
    clash = [c for c in keep if c in stores.columns and c != store_col]
    right = sites.select(*keep).drop(*clash)
    return stores.join(right, store_col, "left")


def store_table(enriched: DataFrame, sites: DataFrame, cadence_divisor: str = "visits") -> DataFrame:
    """The store table: profile (means, items per visit, cadence, last visit) plus attributes."""
    return join_store_attributes(store_profile(enriched, cadence_divisor=cadence_divisor), sites)


def items_per_visit(enriched: DataFrame) -> DataFrame:
    return store_profile(enriched, means=()).select(STORE_KEY, "avg_UPC_per_visit")


def visit_cadence(enriched: DataFrame, cadence_divisor: str = "visits") -> DataFrame:
    return store_profile(enriched, means=(), cadence_divisor=cadence_divisor) \
        .select(STORE_KEY, "days_between_visits")


def last_visit(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy(STORE_KEY).agg(F.max(DATE_KEY).alias("last_visit"))


def visit_rollup(df: DataFrame, store_col: str = STORE_KEY, date_col: str = DATE_KEY, weight: str | None = None) -> DataFrame:
    """Mean of every numeric column (measures, indicators, epochs) per visit.

    Text, timestamps and keys vanish, as they have no mean. A row counts ``weight`` times if that column is given.
    """
    numeric = [f.name for f in df.schema.fields
               if f.name not in (store_col, date_col, weight) and role_of(f) in (MEASURE, INDICATOR, EPOCH)]
    return df.groupBy(store_col, date_col).agg(*[mean(c, weight).alias(c) for c in numeric])


def segment_shares(rows: DataFrame, segment_col: str = "cluster",
                   counted_col: str = "FD_ratio") -> DataFrame:
    """Per segment: rows with a non-null ``counted_col`` and their share of all such rows.

    Rows without a segment are left out. The total comes from a window over the tiny
    per-segment result, not over the rows.
    """
    per = (rows.where(F.col(segment_col).isNotNull())
           .groupBy(segment_col).agg(F.count(counted_col).alias("n")))
    total = F.sum("n").over(Window.partitionBy())
    return per.select(segment_col, "n", (F.col("n") / total).alias("share"))


def distinct_counts(clean: DataFrame, store_col: str = STORE_KEY, date_col: str = DATE_KEY,
                    item_col: str = "item_id") -> DataFrame:
    """Per store: distinct visits, distinct items and rows.

    Distinct visits and items are counted from (store, visit) and (store, item) groups that
    are first reduced map-side, so no task ever holds all rows of one store.
    """
    visits = (clean.groupBy(store_col, date_col).agg(F.count(F.lit(1)).alias("__rows"))
              .groupBy(store_col).agg(F.count(F.lit(1)).alias("n_visits"),
                                      F.sum("__rows").alias("n_rows")))
    items = (clean.where(F.col(item_col).isNotNull()).select(store_col, item_col).distinct()
             .groupBy(store_col).agg(F.count(F.lit(1)).alias("n_items")))
    return (visits.join(items, store_col, "left")
            .select(store_col, F.col("n_visits").cast("bigint"),
                    F.coalesce(F.col("n_items"), F.lit(0)).cast("bigint").alias("n_items"),
                    F.col("n_rows").cast("bigint")))


def covariate_screen(rows: DataFrame, measures, target: str = "shrink_value_per_day") -> DataFrame:
    """Per public measure: coverage over rows, pairs with the target, and Pearson correlation.

    One aggregate pass computes every measure's figures; correlation is null with fewer than
    two pairs or no variance on either side.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for m in measures:
        both = F.col(m).isNotNull() & F.col(target).isNotNull()
        aggs += [F.count(m).alias(f"{m}__cov"),
                 F.count(F.when(both, 1)).alias(f"{m}__n"),
                 F.corr(F.when(both, F.col(m)), F.when(both, F.col(target))).alias(f"{m}__corr")]
    wide = rows.agg(*aggs)
    entries = [F.struct(F.lit(m).alias("measure"),
                        (F.col(f"{m}__cov") / F.col("__rows")).alias("coverage"),
                        F.col(f"{m}__n").cast("bigint").alias("n_pairs"),
                        F.when((F.col(f"{m}__n") >= 2) & ~F.isnan(F.col(f"{m}__corr")),
                               F.col(f"{m}__corr")).alias("corr"))
               for m in measures]
    return wide.select(F.inline(F.array(*entries)))


def cadence_summary(stores: DataFrame, col: str = "days_between_visits") -> DataFrame:
    """Across stores: count, mean and sample standard deviation of the visit cadence."""
    return stores.agg(F.count(F.lit(1)).cast("bigint").alias("n_stores"),
                      F.avg(col).alias("mean_days"),
                      F.stddev_samp(col).alias("sd_days"))
