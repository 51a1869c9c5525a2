"""Store profiles before each visit, lags by row position, and the public land area."""

import duckdb
import pytest

from stocktake.functions.dates import parse_timestamp
from stocktake.operators import enrich, lags, profiles

AS_OF_SQL = """
WITH visits AS (SELECT DISTINCT address1, visit_date FROM lines),
earlier AS (SELECT v.address1, v.visit_date, l.visit_date AS seen, l.* EXCLUDE (address1, visit_date)
            FROM visits v JOIN lines l ON l.address1 = v.address1 AND l.visit_date < v.visit_date)
SELECT v.address1, v.visit_date, count(DISTINCT seen), avg(loss_qty_per_day), avg(loss_value_per_day), avg(POP2010),
       avg(FD_ratio), avg(unemp_rate), avg(dens_sq_mile), count(loss_qty_per_day) / nullif(count(DISTINCT seen), 0),
       floor(epoch(max(seen) - min(seen)) / 86400) / nullif(count(DISTINCT seen), 0), max(seen)
FROM visits v LEFT JOIN earlier e ON e.address1 = v.address1 AND e.visit_date = v.visit_date
GROUP BY v.address1, v.visit_date ORDER BY v.address1, v.visit_date
"""


def lines(spark, rows):
    """Lines of one store and category from (line_id, date, loss)."""
    made = spark.createDataFrame([("s", None, *row, row[2] * 2) for row in rows],
                                 "address1 string, item_category string, line_id long, day string, "
                                 "qty_shrink_per_day double, shrink_value_per_day double")
    return made.withColumn("visit_date", parse_timestamp("day"))


def test_positions_count_over_visits(spark):
    rows = lines(spark, [(1, "1/1/2017", 1.0), (2, "1/1/2017", 3.0), (3, "2/1/2017", 5.0), (5, "3/1/2017", 9.0),
                         (4, "3/1/2017", 7.0)])
    [row] = lags.positional_lag(rows, ["address1", "item_category"], "line_id").collect()
    assert (row["line_id"], row["qty_shrink_per_day_lag1"], row["qty_shrink_per_day_lag2"]) == (4, 8.0, 5.0)
    everything = lags.positional_lag(rows, ["address1", "item_category"], "line_id", remove_incomplete=False)
    assert everything.count() == 5 and everything.where("qty_shrink_per_day_lag1 IS NOT NULL").count() == 2


def test_lines_carry_the_land_area_of_their_zip(spark):
    visits = spark.createDataFrame([(1, 501)], "line_id long, zip_code int")
    food = spark.createDataFrame([(501, 1.0, 1.0, 1.0)], "zip_code long, POP2010 double, LAPOP1_10 double, FD_ratio double")
    rates = spark.createDataFrame([(501, 4.0), (501, 5.0), (501, None)], "zip_code long, unemp_rate double")
    density = spark.createDataFrame([(501, 9.0, 2.5)], "zip_code long, dens_sq_mile double, land_sq_mile double")
    found = enrich.enrich_public(visits, food, rates, density).collect()
    assert [(row["land_sq_mile"], row["zip_code"]) for row in found] == [(2.5, "00501")] * 2
