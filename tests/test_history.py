import duckdb
import pytest
from pyspark.sql import functions as F

from stocktake.operators import enrich, features
from stocktake.operators.cleaning import one_hot, one_hot_levels
from stocktake.plans import modeling, stages


def test_split_does_not_depend_on_partitions(spark):
    rows = spark.range(1000).selectExpr("id AS line_id", "cast(id % 3 AS int) AS cluster", "rand() AS mean")
    parts = [features.stratified_split(table).where("part = 'test'").select("line_id").collect()
             for table in (rows.coalesce(1), rows.repartition(16))]
    assert sorted(parts[0]) == sorted(parts[1]) and len(parts[0]) == 67 + 67 + 67


def test_levels_with_dots_and_exact_city_names(spark):
    rows = spark.createDataFrame([("x.y", "Austin"), ("x_y", "AUSTIN"), (None, None)], "item_category string, city string")
    coded = one_hot(rows, one_hot_levels(rows, ["item_category"]))
    assert [row["item_category_x_y"] for row in coded.collect()] == [1, 1, 0]
    crime = spark.createDataFrame([("TX", "Austin", 1.0, 2.0)],
                                  "state string, city string, violent_per_1k double, property_per_1k double")
    found = enrich.enrich_by_city(rows.withColumn("state", F.lit("TX")), crime)
    assert found.where("violent_per_1k IS NOT NULL").count() == 1


def test_forests_predict_within_the_training_targets(spark):
    rows = spark.range(200).selectExpr(
        "id AS line_id", "0 AS cluster", "cast(id % 7 AS double) AS qty_shrink_per_day_lag1_by_cat",
        "5 + cast(id % 7 AS double) AS qty_shrink_per_day",
        "cast(timestampadd(DAY, cast(id AS int), timestamp'2017-05-01') AS timestamp_ntz) AS visit_date")
    low, high = modeling.forest_test_predictions(rows).agg(F.min("prediction"), F.max("prediction")).first()
    assert 5 <= low <= high <= 11


def test_indicators_are_added_after_the_lags_are_joined(spark, base_dir):
    """They double the width of a line, so they must not be shuffled with it."""
    lagged = stages.Stages(spark, base_dir).lagged_by_category
    assert any(c.startswith("item_category_") for c in lagged.columns)
    plan = lagged._jdf.queryExecution().optimizedPlan().toString()
    assert "item_category_" not in plan[plan.index("Join "):]


def test_rows_for_models_are_kept_in_parts_of_bounded_size(spark):
    few, many = (modeling.cached_rows(spark.range(100 + i, numPartitions=2), lines) for i, lines in enumerate((1_000, 10_000_000)))
    assert few.rdd.getNumPartitions() == 2 and many.rdd.getNumPartitions() == 50 and many.count() == 101


def test_parts_are_bounded_however_many_parts_a_shuffle_has(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 200)
    try:
        assert modeling.cached_rows(spark.range(100, numPartitions=1), 10_000_000).rdd.getNumPartitions() == 50
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_few_columns_are_lagged_from_lines_cleaned_once(spark, base_dir):
    st = stages.Stages(spark, base_dir)
    whole, few = (st.lag(stages.CATEGORY_KEYS, "_by_cat", columns=c) for c in (None, ["line_id"]))
    assert few._jdf.queryExecution().withCachedData().toString().count("InMemoryRelation") == 2
    wanted = ["line_id", "qty_shrink_per_day", "qty_shrink_per_day_lag1_by_cat", "qty_shrink_per_day_lag2_by_cat"]
    sums = [df.select(F.count("*"), *[F.sum(c) for c in wanted]).first() for df in (whole, few)]
    assert list(sums[0]) == pytest.approx(list(sums[1])) and sums[0][0] > 0


def test_visits_and_their_lags_share_one_summary_of_lines(spark, base_dir):
    visits = stages.Stages(spark, base_dir).visit_losses
    visits.unpersist()
    assert visits._jdf.queryExecution().withCachedData().toString().count("InMemoryRelation") == 2
