"""Hand-worked cases for parsing, zips, elapsed days, rates and one-hot encoding."""

import datetime as dt

from pyspark.sql import functions as F

from stocktake.functions.dates import elapsed_days, epoch_seconds, parse_timestamp
from stocktake.functions.zips import zip_pad, zip_prefix
from stocktake.operators import cleaning


def test_parse_forms(spark):
    rows = [("10/1/2017",), ("2017-10-01 08:30:15.9",), ("junk",), ("2017-1-5 08:30:15",),
            ("1/5/2017 9:05",), ("00/00/0000",), ("2017-02-30 00:00:00",), (" 2017-10-01T08:30:15 ",),
            ("2017-10-01T08:30:15.5",), (None,), ("",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string")
           .select(parse_timestamp("s")).collect()]
    assert got == [dt.datetime(2017, 10, 1), dt.datetime(2017, 10, 1, 8, 30, 15), None,
                   dt.datetime(2017, 1, 5, 8, 30, 15), dt.datetime(2017, 1, 5, 9, 5), None, None,
                   dt.datetime(2017, 10, 1, 8, 30, 15), None, None, None]


def test_parse_ignores_session_zone(spark):
    df = spark.createDataFrame([("2017-01-01 00:00:00",)], "s string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        values = []
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            values.append(df.select(epoch_seconds(parse_timestamp("s"))).first()[0])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert values == [1483228800, 1483228800]


def test_zip_prefix_and_pad(spark):
    df = spark.createDataFrame([("02134-5678",), ("2134-5678",), ("90210",), (None,), ("021",)], "p string")
    got = df.select(zip_prefix("p").alias("z")).select("z", zip_pad("z").alias("s")).collect()
    assert [tuple(r) for r in got] == [(2134, "02134"), (None, None), (90210, "90210"),
                                       (None, None), (None, None)]


def test_elapsed_days_floor(spark):
    df = spark.createDataFrame([("2017-03-01 18:00:00", "2017-03-03 06:00:00")], "a string, b string")
    df = df.select(parse_timestamp("a").alias("a"), parse_timestamp("b").alias("b"))
    got = df.select(elapsed_days("a", "b"), elapsed_days("b", "a"), elapsed_days("a", "a")).first()
    assert tuple(got) == (1, -2, 0)


def test_rates_zero_gap_is_null(spark):
    df = spark.createDataFrame([("2017-03-01 00:00:00", "2017-03-04 00:00:00", 6.0, 3.0),
                                ("2017-03-01 00:00:00", "2017-03-01 12:00:00", 6.0, 3.0)],
                               "prev_visit_date string, visit_date string, qty_shrink double, shrink_value double")
    df = cleaning.parse_timestamps(df, ("prev_visit_date", "visit_date"))
    got = cleaning.add_rates(df).select("qty_shrink_per_day", "shrink_value_per_day").collect()
    assert [tuple(r) for r in got] == [(2.0, 1.0), (None, None)]


def test_one_hot_levels_and_nulls(spark):
    df = spark.createDataFrame([("b", "x"), ("a", None), (None, "x")], "item_category string, customer_id string")
    levels = cleaning.one_hot_levels(df)
    assert levels == {"item_category": ["a", "b"], "customer_id": ["x"]}
    out = cleaning.one_hot(df, levels)
    rows = out.select("item_category_a", "item_category_b", "customer_id_x").collect()
    assert [tuple(r) for r in rows] == [(0, 1, 1), (1, 0, 0), (0, 0, 1)]
    kept = cleaning.drop_incomplete(out)
    assert kept.count() == 3


def test_clean_visits_on_odd_rows(spark, odd_dir):
    from stocktake.plans import stages
    clean = stages.clean(spark, odd_dir)
    assert clean.where(F.col("address1").isNull()).count() == 0
    assert clean.where(F.col("qty_shrink_per_day").isNull()).count() == 0
    assert "postal_code" not in clean.columns and "address3" not in clean.columns
