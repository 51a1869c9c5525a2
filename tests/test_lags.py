"""Lag cases: per distinct date means, no self-leakage, positional variant."""

import datetime as dt

from stocktake.operators import lags

ROWS = [(1, "k", dt.datetime(2017, 1, 1), 5.0), (2, "k", dt.datetime(2017, 1, 2), 10.0),
        (3, "k", dt.datetime(2017, 1, 2), 20.0), (4, "k", dt.datetime(2017, 1, 3), 30.0),
        (5, "k", dt.datetime(2017, 1, 3), 50.0)]


def _df(spark):
    return spark.createDataFrame(ROWS, "row_id long, key string, visit_date timestamp_ntz, x double")


def test_visit_lag_by_distinct_date(spark):
    out = lags.visit_lag(_df(spark), ["key"], variables=["x"], periods=2, remove_incomplete=False)
    got = {r["row_id"]: (r["x_lag1"], r["x_lag2"]) for r in out.collect()}
    assert got == {1: (None, None), 2: (5.0, None), 3: (5.0, None), 4: (15.0, 5.0), 5: (15.0, 5.0)}


def test_visit_lag_drops_incomplete(spark):
    out = lags.visit_lag(_df(spark), ["key"], variables=["x"], periods=2)
    assert sorted(r["row_id"] for r in out.collect()) == [4, 5]


def test_future_values_never_change_lags(spark):
    base = lags.visit_lag(_df(spark), ["key"], variables=["x"], periods=1, remove_incomplete=False)
    changed = _df(spark).withColumn("x", __import__("pyspark.sql.functions", fromlist=["when"]).when(
        __import__("pyspark.sql.functions", fromlist=["col"]).col("row_id") >= 4, 999.0).otherwise(
        __import__("pyspark.sql.functions", fromlist=["col"]).col("x")))
    other = lags.visit_lag(changed, ["key"], variables=["x"], periods=1, remove_incomplete=False)
    a = {r["row_id"]: r["x_lag1"] for r in base.collect()}
    b = {r["row_id"]: r["x_lag1"] for r in other.collect()}
    assert a == b


def test_positional_lag_matches_row_shift(spark):
    out = lags.positional_lag(_df(spark), ["key"], "row_id", variables=["x"], periods=2,
                              remove_incomplete=False)
    got = {r["row_id"]: (r["x_lag1"], r["x_lag2"]) for r in out.collect()}
    assert got == {1: (None, None), 2: (None, None), 3: (None, None), 4: (40.0, 15.0), 5: (15.0, None)}


def test_lags_of_some_rows_come_from_all_rows(spark):
    df = _df(spark)
    every = lags.visit_lag(df, ["key"], variables=["x"], periods=1)
    newest = df.agg({"visit_date": "max"}).first()[0]
    some = lags.visit_lag(df, ["key"], variables=["x"], periods=1, rows=df.where(df.visit_date == newest))
    assert some.count() > 0
    assert sorted(map(tuple, some.collect())) == sorted(map(tuple, every.where(every.visit_date == newest).collect()))


def test_visit_lag_over_summed_up_rows(spark):
    """A summary with row counts gives the lags that its rows give."""
    parts = [("k", dt.datetime(2017, 1, 1), 4.0, 1), ("k", dt.datetime(2017, 1, 1), 7.0, 2), ("k", dt.datetime(2017, 1, 1), None, 5),
             ("k", dt.datetime(2017, 1, 2), 1.0, 3)]
    summed = spark.createDataFrame(parts, "key string, visit_date timestamp_ntz, x double, n long")
    out = lags.visit_lag(summed, ["key"], variables=["x"], periods=1, weight="n")
    assert [r["x_lag1"] for r in out.collect()] == [6.0]
