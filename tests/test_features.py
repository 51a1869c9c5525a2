"""Feature lists, roles, splits and scaling."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocktake.operators import features


def test_features_sorted_by_code_point_and_target_required():
    schema = T.StructType([T.StructField(n, T.DoubleType()) for n in
                           ["b", "A", "qty_shrink_per_day", "a", "shrink_value"]])
    assert features.features_and_target(schema) == ["A", "a", "b"]
    with pytest.raises(ValueError):
        features.features_and_target(schema, target="b")


def test_roles():
    schema = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("k_1", T.ByteType()),
                           T.StructField("visit_date_int", T.LongType()),
                           T.StructField("line_id", T.LongType()), T.StructField("s", T.StringType()),
                           T.StructField("cluster", T.IntegerType())])
    got = {f: (r, m) for f, r, m in features.select_by_role(schema, schema.fieldNames())}
    assert got == {"x": ("measure", True), "k_1": ("indicator", True),
                   "visit_date_int": ("epoch", False), "line_id": ("identifier", False),
                   "s": ("identifier", False), "cluster": ("identifier", False)}


def test_forecast_features_once_each():
    cols = list(features.FORECAST_FEATURES) + ["customer_id_1", "customer_id_2", "other"]
    out = features.select_forecast_features(cols + ["customer_id_1"])
    assert out.count("customer_id_1") == 1 and "other" not in out
    with pytest.raises(ValueError):
        features.select_forecast_features(["FD_ratio"])


def test_time_split_boundary(spark):
    df = spark.createDataFrame([("2017-09-30 23:59:59",), ("2017-10-01 00:00:00",)], "d string") \
        .select(F.col("d").cast("timestamp_ntz").alias("visit_date"))
    parts = [r["part"] for r in features.time_split(df, "2017-10-01 00:00:00").collect()]
    assert parts == ["train", "test"]


def test_standardize_population_deviation(spark):
    df = spark.createDataFrame([(0.0, 7.0), (2.0, 7.0), (10.0, 7.0), (12.0, 7.0)], "a double, b double")
    out = features.standardize(df, ["a", "b"]).collect()
    assert [round(r["a"], 4) for r in out] == [-1.1767, -0.7845, 0.7845, 1.1767]
    assert [r["b"] for r in out] == [0.0, 0.0, 0.0, 0.0]


def test_shared_minmax(spark):
    df = spark.createDataFrame([(0, 100), (50, 200)], "a long, b long")
    out = features.shared_minmax(df, ["a", "b"]).collect()
    assert [(r["a"], r["b"]) for r in out] == [(0.0, 0.5), (0.25, 1.0)]


def test_scaler_fits_on_train_only(spark, tmp_path):
    train = spark.createDataFrame([(0.0, 0), (2.0, 10)], "x double, t_int long")
    test = spark.createDataFrame([(4.0, 20)], "x double, t_int long")
    model = features.FeatureScaler(measureCols=["x"], epochCols=["t_int"]).fit(train)
    row = model.transform(test).first()
    assert row["x"] == pytest.approx(3.0) and row["t_int"] == pytest.approx(2.0)
    model.write().overwrite().save(str(tmp_path / "scaler"))
    again = features.FeatureScalerModel.load(str(tmp_path / "scaler"))
    assert again.transform(test).first()["x"] == pytest.approx(3.0)


def test_stratified_split_exact_and_stable(spark):
    rows = [(i, i % 3) for i in range(1000)]
    df = spark.createDataFrame(rows, "line_id long, cluster int")
    a = features.stratified_split(df, seed=7)
    b = features.stratified_split(df.repartition(5), seed=7)
    counts = {r["cluster"]: r["count"] for r in a.where("part = 'test'").groupBy("cluster").count().collect()}
    sizes = {c: sum(1 for _, k in rows if k == c) for c in range(3)}
    assert counts == {c: int(n * 0.2 + 0.5) for c, n in sizes.items()}
    assert a.count() == 1000
    key = ["line_id", "cluster", "part"]
    assert sorted(map(tuple, a.select(key).collect())) == sorted(map(tuple, b.select(key).collect()))


def test_split_computes_its_rows_once(spark):
    from stocktake.operators.features import stratified_split

    computed = spark.sparkContext.accumulator(0)

    def segment(i):
        computed.add(1)
        return i % 2

    rows = spark.range(40, numPartitions=3).withColumn("cluster", F.udf(segment, "int")("id"))
    split = stratified_split(rows, "cluster", keep=["id"]).collect()
    assert computed.value == 40
    assert sorted(r["id"] for r in split) == list(range(40))
    assert [sum(r["part"] == "test" and r["cluster"] == c for r in split) for c in (0, 1)] == [4, 4]
