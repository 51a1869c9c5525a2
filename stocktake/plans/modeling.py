"""Item-level visit prediction jobs: feature lists, splits and per-segment models.

Rows are clean visit lines lagged per (store, category) and enriched; the target is the
quantity lost per day. Jobs that need segments take a DataFrame of ``(address1, cluster)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocktake.functions.roles import MEASURE, columns_with_role
from stocktake.operators import features
from stocktake.operators.linear import SegmentLinearModel, fit_segment_ols
from stocktake.operators.mlp import TASK_ROWS
from stocktake.plans import stages
from stocktake.session import cut_lineage

VISIT_TARGET = "qty_shrink_per_day"
VISIT_LAG1 = "qty_shrink_per_day_lag1_by_cat"
VISIT_LAG2 = "qty_shrink_per_day_lag2_by_cat"


def with_segments(rows: DataFrame, segments: DataFrame, key: str = "address1") -> DataFrame:
    return rows.join(segments.select(key, "cluster"), key, "left")


def _with_cluster_field(schema: T.StructType) -> T.StructType:
    if "cluster" in schema.fieldNames():
        return schema
    return T.StructType(schema.fields + [T.StructField("cluster", T.IntegerType(), True)])


def visit_feature_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature columns for visit prediction in model order (code-point order of names).

    Only the schema of the lagged, enriched, segmented rows is needed, so no data is read.
    """
    schema = _with_cluster_field(stages.lagged_by_category(spark, base_dir).schema)
    names = features.features_and_target(schema, VISIT_TARGET)
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)],
                                 "position int, feature string")


def visit_feature_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Role of each visit feature; models use measures and indicators."""
    schema = _with_cluster_field(stages.lagged_by_category(spark, base_dir).schema)
    names = features.features_and_target(schema, VISIT_TARGET)
    return spark.createDataFrame(features.select_by_role(schema, names),
                                 "feature string, role string, model_input boolean")


def forecast_feature_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store-forecast features known before a visit: fixed list plus chain indicators."""
    cols = stages.rollup(spark, base_dir).columns + ["avg_UPC_per_visit", "days_between_visits"]
    return spark.createDataFrame([(n,) for n in features.select_forecast_features(cols)],
                                 "feature string")


def fit_visit_lag_model(rows: DataFrame, split_date: str = stages.SPLIT_DATE) -> SegmentLinearModel:
    """Per-segment least squares of quantity lost per day on its two category lags.

    ``rows`` carry a ``cluster`` column; training rows are dated before ``split_date``.
    """
    train = rows.where(F.col("visit_date") < F.lit(split_date).cast("timestamp_ntz"))
    segments = [r[0] for r in rows.select("cluster").where(F.col("cluster").isNotNull())
                .distinct().collect()]
    return fit_segment_ols(train, [VISIT_LAG1, VISIT_LAG2], VISIT_TARGET, segments=segments)


def predict_visit_lag_model(rows: DataFrame, model: SegmentLinearModel,
                            split_date: str = stages.SPLIT_DATE) -> DataFrame:
    """Score each test row with its own segment's model (null without a model)."""
    test = rows.where(F.col("visit_date") >= F.lit(split_date).cast("timestamp_ntz"))
    return test.select("line_id", "cluster", model.predict_column().alias("prediction"))


def split_visit_rows(rows: DataFrame, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Seeded stratified split of item-level rows per segment: line_id, cluster, part."""
    return features.stratified_split(rows, "cluster", test_fraction, seed, keep=["line_id"]) \
        .select("line_id", "cluster", "part")


FOREST_TREES, FOREST_DEPTH = 10, 5
SEED = 42

#: Models read measures under this prefix; the columns themselves keep their own units.
SCALED = "scaled_"


def fit_input_scaler(train: DataFrame, inputs: list[str]):
    """Scaler of the measures among ``inputs``, learned from training rows, and the models' input names."""
    measures = columns_with_role(train.schema, MEASURE, columns=inputs)
    scaler = features.FeatureScaler(measureCols=measures, scaleEpochs=False, outputPrefix=SCALED).fit(train)
    return scaler, [SCALED + c if c in measures else c for c in inputs]


def visit_model_inputs(rows: DataFrame) -> list[str]:
    """Model input columns (measures and indicators) in feature-list order."""
    return features.model_inputs(_with_cluster_field(rows.schema), VISIT_TARGET)


def model_rows(rows: DataFrame) -> DataFrame:
    """The columns that visit models learn from or return; others would only fill the cache."""
    return rows.select("line_id", "cluster", "visit_date", VISIT_TARGET, *visit_model_inputs(rows))


def cached_rows(rows: DataFrame, lines: int) -> DataFrame:
    """Persist rows made from so many ``lines``; those that give every core work are dealt into parts of TASK_ROWS lines.

    Shuffled parts may be merged by their compressed size, and would then grow with the table.
    """
    tasks = lines // TASK_ROWS
    return (rows.repartition(tasks) if tasks > rows.sparkSession.sparkContext.defaultParallelism else rows).cache()


def lag_model_rows(rows: DataFrame) -> DataFrame:
    """The columns that the lag model needs."""
    return rows.select("line_id", "cluster", "visit_date", VISIT_TARGET, VISIT_LAG1, VISIT_LAG2)


def fit_segment_forests(rows: DataFrame, split_date: str = stages.SPLIT_DATE,
                        num_trees: int = FOREST_TREES, seed: int = SEED):
    """Scaler fitted on training rows and one random forest per segment on its training rows."""
    from pyspark.ml.regression import RandomForestRegressor
    from stocktake.operators.models import SegmentedRegressor
    inputs = visit_model_inputs(rows)
    train = rows.where(F.col("visit_date") < F.lit(split_date).cast("timestamp_ntz"))
    scaler, names = fit_input_scaler(train, inputs)
    forest = RandomForestRegressor(numTrees=num_trees, maxDepth=FOREST_DEPTH, seed=seed)
    model = SegmentedRegressor(forest, names, VISIT_TARGET).fit(scaler.transform(train).select("cluster", VISIT_TARGET, *names))
    return scaler, model


def forest_test_predictions(rows: DataFrame, split_date: str = stages.SPLIT_DATE,
                            num_trees: int = FOREST_TREES, seed: int = SEED) -> DataFrame:
    """Per test row: its segment forest's prediction of quantity lost per day."""
    scaler, model = fit_segment_forests(rows, split_date, num_trees, seed)
    test = rows.where(F.col("visit_date") >= F.lit(split_date).cast("timestamp_ntz"))
    return model.transform(scaler.transform(test)).select("line_id", "cluster", "prediction")


def forest_top_features(rows: DataFrame, split_date: str = stages.SPLIT_DATE,
                        num_trees: int = FOREST_TREES, seed: int = SEED, top: int = 6) -> DataFrame:
    """Six most important features of each segment's forest."""
    from stocktake.operators.models import top_importances
    _, model = fit_segment_forests(rows, split_date, num_trees, seed)
    return top_importances(rows.sparkSession, model, top, prefix=SCALED)


FOLD_ORDER = ("visit_date", "line_id", "last_edit_date")


def model_comparison(spark: SparkSession, base_dir: str, folds: int = 10) -> DataFrame:
    """Ten contiguous folds (by visit date, line, edit date): scores of 'mean' and 'ols'."""
    from stocktake.operators.models import compare_linear_models, contiguous_folds
    rows = stages.lagged_by_category(spark, base_dir)
    folded = contiguous_folds(rows.select(*FOLD_ORDER, VISIT_TARGET, VISIT_LAG1, VISIT_LAG2), FOLD_ORDER, folds)
    return compare_linear_models(spark, folded, [VISIT_LAG1, VISIT_LAG2], VISIT_TARGET, folds)


#: The network among the ranked models: one hidden layer, at most 100 epochs.
RANKED_NETWORK = {"alpha": 0.0001, "activation": "relu", "hidden_layer_sizes": [100], "learning_rate_init": 0.001, "max_iter": 100}


def model_ranking(spark: SparkSession, base_dir: str, others: dict | None = None, folds: int = 10) -> DataFrame:
    """Kinds of models for visit prediction, the most accurate one first, scored on the same contiguous folds.

    'mean' and 'ols' are those of :func:`model_comparison`. Forest, boosted trees and network use all model
    inputs, scaled with the statistics of their training folds. ``others`` maps further names to Spark ML
    regressors.
    """
    from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
    from stocktake.operators.models import compare_linear_models, contiguous_folds, cross_validate, cross_validate_network

    rows = stages.lagged_by_category(spark, base_dir)
    inputs = visit_model_inputs(rows)
    measures = columns_with_role(rows.schema, MEASURE, columns=inputs)
    kept = dict.fromkeys([*FOLD_ORDER, VISIT_TARGET, VISIT_LAG1, VISIT_LAG2, *inputs])
    folded = cut_lineage(contiguous_folds(rows.select(*kept), FOLD_ORDER, folds))
    linear = compare_linear_models(spark, folded, [VISIT_LAG1, VISIT_LAG2], VISIT_TARGET, folds)
    scores = {r["model"]: (r["mean_score"], r["sd_score"]) for r in linear.collect()}
    regressors = {"forest": RandomForestRegressor(numTrees=FOREST_TREES, maxDepth=FOREST_DEPTH, seed=SEED),
                  "boosted": GBTRegressor(maxIter=10, maxDepth=3, seed=SEED), **(others or {})}
    scaler = features.FeatureScaler(measureCols=measures, scaleEpochs=False, outputPrefix=SCALED)
    scores |= cross_validate(folded, regressors, [SCALED + c if c in measures else c for c in inputs], VISIT_TARGET, folds,
                             scaler=scaler)
    scores["mlp"] = cross_validate_network(folded, RANKED_NETWORK, inputs, measures, VISIT_TARGET, folds, seed=SEED)
    ranked = sorted(scores.items(), key=lambda item: (-item[1][0], item[0]))
    return spark.createDataFrame([(name, *map(float, score), rank) for rank, (name, score) in enumerate(ranked, 1)],
                                 "model string, mean_score double, sd_score double, rank int")


#: Network settings that a search compares: two of each kind of value.
SEARCHED_SETTINGS = [{"alpha": alpha, "hidden_layer_sizes": layers, "learning_rate_init": rate, "activation": activation}
                     for alpha in (0.0001, 1.0) for layers in ([50, 50], [100]) for rate in (0.01, 0.001)
                     for activation in ("identity", "relu")]


def network_search(rows: DataFrame, grid=None, split_date: str = stages.SPLIT_DATE) -> DataFrame:
    """The best network setting of each segment for visit prediction, by three contiguous folds of training rows."""
    from stocktake.operators.tuning import halving_search_by_segment

    train = rows.where(F.col("visit_date") < F.lit(split_date).cast("timestamp_ntz"))
    scaler, names = fit_input_scaler(train, visit_model_inputs(rows))
    return halving_search_by_segment(scaler.transform(train), names, VISIT_TARGET, grid or SEARCHED_SETTINGS,
                                     ["visit_date", "line_id"])
