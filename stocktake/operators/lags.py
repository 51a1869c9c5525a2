"""Lag features over irregular visit series, and first/last visit selections.

``visit_lag`` gives each row the mean of a variable at the key's p-th previous distinct
visit date. It first reduces rows to one per (key, date) with a partial aggregate, lags
that small per-visit table with a window, and joins the lags back on (key, date). The rows
themselves are never sorted per key, and a store holding a large share of all rows is
spread over its many visits in the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LAG_TARGETS = ("qty_shrink_per_day", "shrink_value_per_day")


def lag_name(var: str, period: int, suffix: str) -> str:
    return f"{var}_lag{period}{suffix}"


def _null_safe_join(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Left join on ``keys`` where null keys match each other (a null category is a group)."""
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, "left").drop(*[f"__r_{k}" for k in keys])


def mean(column: str, weight: str | None = None) -> Column:
    """The mean of a column; with ``weight``, each row counts as so many."""
    if weight is None:
        return F.avg(column)
    known = F.when(F.col(column).isNotNull(), F.col(weight))
    return F.try_divide(F.sum(F.col(column) * F.col(weight)), F.sum(known))


def visit_means(df: DataFrame, keys, date_col: str, variables, weight: str | None = None) -> DataFrame:
    """One row per (keys, date) with each variable's mean."""
    return df.groupBy(*keys, date_col).agg(*[mean(v, weight).alias(v) for v in variables])


def visit_lag(df: DataFrame, keys, date_col: str = "visit_date", variables=LAG_TARGETS,
              periods: int = 2, suffix: str = "", remove_incomplete: bool = True, rows: DataFrame | None = None,
              weight: str | None = None) -> DataFrame:
    """Add ``<var>_lag<p><suffix>`` for p = 1..periods: the mean at the p-th previous date.

    The means are taken over ``df``, where a row counts ``weight`` times if that column is given; ``rows``
    are those of its rows that get the lags, by default all.
    Rows whose key has fewer than p earlier dates get null; with ``remove_incomplete`` rows
    with any null lag are dropped. Dates are compared exactly; rows of one date share lags,
    and a row never sees its own visit.
    """
    keys = list(keys)
    means = visit_means(df, keys, date_col, variables, weight)
    w = Window.partitionBy(*keys).orderBy(date_col)
    lag_cols = {lag_name(v, p, suffix): F.lag(v, p).over(w)
                for p in range(1, periods + 1) for v in variables}
    lagged = means.select(*keys, date_col, *[c.alias(n) for n, c in lag_cols.items()])
    out = _null_safe_join(df if rows is None else rows, lagged, keys + [date_col])
    if remove_incomplete:
        cond = F.lit(True)
        for n in lag_cols:
            cond = cond & F.col(n).isNotNull()
        out = out.where(cond)
    return out


def positional_lag(df: DataFrame, keys, row_id: str, date_col: str = "visit_date",
                   variables=LAG_TARGETS, periods: int = 2, suffix: str = "",
                   remove_incomplete: bool = True) -> DataFrame:
    """Row-position variant of the lag, for comparison with row-shifting pipelines.

    Rows of a key are ordered newest first (ties by ``row_id``); row k takes the mean of the
    date found p rows later, and only the first D - p rows are filled, D being the key's
    number of distinct dates. With several rows per date a row can receive its own visit's
    mean, so prefer ``visit_lag``.

    A row's position is the number of rows of newer visits plus its rank within its visit, so
    that no task sorts all rows of a key. Only the first D positions matter, and they are
    looked up in a table that has as many rows as there are visits.
    """
    keys = list(keys)
    newest_first = Window.partitionBy(*keys).orderBy(F.col(date_col).desc())
    visits = (df.groupBy(*keys, date_col).agg(F.count(F.lit(1)).alias("__rows"), *[F.avg(v).alias(v) for v in variables])
              .withColumn("__d", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
              .withColumn("__newer", F.coalesce(F.sum("__rows").over(
                  newest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("__filled", F.col("__newer") < F.col("__d") - periods))
    held = visits.where(F.col("__newer") < F.col("__d")).select(*keys, *variables, F.explode(F.sequence(
        F.col("__newer") + 1, F.least(F.col("__newer") + F.col("__rows"), "__d"))).alias("__position"))
    by_position = Window.partitionBy(*keys).orderBy("__position")
    lag_cols = {lag_name(v, p, suffix): F.lead(v, p).over(by_position)
                for p in range(1, periods + 1) for v in variables}
    lagged = held.select(*keys, "__position", *[c.alias(n) for n, c in lag_cols.items()])

    rows = _null_safe_join(df, visits.select(*keys, date_col, "__newer", "__filled"), keys + [date_col])
    if remove_incomplete:
        rows = rows.where("__filled")
    rank = F.row_number().over(Window.partitionBy(*keys, date_col).orderBy(row_id))
    rows = rows.withColumn("__position", F.col("__newer") + rank).drop("__newer", "__filled")
    out = _null_safe_join(rows, lagged, keys + ["__position"]).drop("__position")
    return out.dropna(subset=list(lag_cols)) if remove_incomplete else out


def latest_rows(df: DataFrame, key: str = "address1", date_col: str = "visit_date") -> DataFrame:
    """The newest row of each key (a top-1 per group that Spark limits inside each window)."""
    w = Window.partitionBy(key).orderBy(F.col(date_col).desc())
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def first_n_visits(df: DataFrame, n: int, actual: str, naive_lag: str, key: str = "address1",
                   date_col: str = "visit_date") -> DataFrame:
    """Per key, its ``n`` oldest rows numbered ``horizon`` 1..n, each carrying the first row's lag.

    Input rows are one per visit (a visit rollup), so each window holds one store's visits.
    """
    w = Window.partitionBy(key).orderBy(date_col)
    numbered = df.withColumn("horizon", F.row_number().over(w)).where(F.col("horizon") <= n)
    first = Window.partitionBy(key).orderBy("horizon")
    return numbered.select(
        key, F.col("horizon").cast("int").alias("horizon"), date_col,
        F.col(actual).alias("actual"),
        F.first(naive_lag).over(first.rowsBetween(Window.unboundedPreceding,
                                                  Window.unboundedFollowing)).alias("naive"),
        *[c for c in df.columns if c not in (key, date_col)])
