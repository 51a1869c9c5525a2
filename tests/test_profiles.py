"""Store profile cases: items per visit, cadence, last visit, shares, cadence summary."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stocktake.operators import profiles


def _visits(spark):
    rows = [("s", dt.datetime(2017, 1, 1), 1.0), ("s", dt.datetime(2017, 1, 1), 2.0),
            ("s", dt.datetime(2017, 1, 21), 3.0), ("s", dt.datetime(2017, 2, 10), 4.0),
            ("s", dt.datetime(2017, 2, 10), 5.0), ("s", dt.datetime(2017, 2, 10), None),
            ("t", dt.datetime(2017, 5, 5), 1.0)]
    return spark.createDataFrame(rows, "address1 string, visit_date timestamp_ntz, qty_shrink_per_day double")


def test_cadence_by_gaps(spark):
    prof = {r["address1"]: r for r in profiles.store_profile(_visits(spark), means=(), cadence_divisor="gaps").collect()}
    assert prof["s"]["days_between_visits"] == pytest.approx(20.0)
    assert prof["t"]["days_between_visits"] is None


def test_segment_shares_sum_to_one(spark):
    rows = [(0, 1.0), (0, None), (1, 2.0), (1, 3.0), (None, 4.0)]
    df = spark.createDataFrame(rows, "cluster int, FD_ratio double")
    got = {r["cluster"]: (r["n"], r["share"]) for r in profiles.segment_shares(df).collect()}
    assert got == {0: (1, pytest.approx(1 / 3)), 1: (2, pytest.approx(2 / 3))}


def test_cadence_summary_single_store(spark):
    df = spark.createDataFrame([("a", 10.0)], "address1 string, days_between_visits double")
    r = profiles.cadence_summary(df).first()
    assert (r["n_stores"], r["mean_days"], r["sd_days"]) == (1, 10.0, None)


def test_rollup_of_summed_up_rows(spark):
    """Rows that stand for several item rows give the same figures as these."""
    rows = _visits(spark)
    summed = rows.groupBy(rows.columns).agg(F.count("*").alias("n"))
    for weight, df in ((None, rows.union(rows)), ("n", summed.withColumn("n", F.col("n") * 2))):
        visits = profiles.visit_rollup(df, weight=weight)
        assert visits.columns == ["address1", "visit_date", "qty_shrink_per_day"]
        assert sorted(r["qty_shrink_per_day"] for r in visits.collect()) == [1.0, 1.5, 3.0, 4.5]
