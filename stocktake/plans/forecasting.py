"""Store-level forecasting jobs on store-visit rows (the visit rollup).

The lag model here predicts a store's loss per day at its next visit from its two previous
visits, fitted per segment by least squares. Jobs that need segments take a DataFrame of
``(address1, cluster)``; the learned segmentation lives in :mod:`stocktake.plans.stores`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.operators import evaluation, forecast, lags, profiles
from stocktake.operators.linear import SegmentLinearModel, fit_segment_ols, linear_recursion, \
    recursion_terms
from stocktake.plans import stages

TARGET = "shrink_value_per_day"
LAG1 = "shrink_value_per_day_lag1_by_store"
LAG2 = "shrink_value_per_day_lag2_by_store"
FORECAST_PERIODS = 5
BACKTEST_VISITS = 12
# Default forecast window: the first quarter after the visit history ends.
WINDOW_START = "2018-01-01 00:00:00"
WINDOW_END = "2018-04-01 00:00:00"


def attach_segments(rows: DataFrame, segments: DataFrame, key: str = "address1",
                    extra=()) -> DataFrame:
    """Left-join each row's store segment (and ``extra`` store columns); no segment gives null."""
    return rows.join(segments.select(key, "cluster", *extra), key, "left")


def fit_lag_model(rollup: DataFrame, segments: DataFrame, split_date: str = stages.SPLIT_DATE) -> SegmentLinearModel:
    """Per-segment least squares of loss per day on the two store lags, training visits only."""
    train = attach_segments(rollup, segments).where(
        F.col("visit_date") < F.lit(split_date).cast("timestamp_ntz"))
    return fit_segment_ols(train, [LAG1, LAG2], TARGET)


def lag_model_test_errors(rollup: DataFrame, segments: DataFrame, model: SegmentLinearModel,
                          split_date: str = stages.SPLIT_DATE) -> DataFrame:
    """One-step RMSE of the lag model and of the last-visit baseline per segment, test visits."""
    test = test_rows(rollup, segments, split_date)
    scored = test.withColumn("__pred", model.predict_column())
    return evaluation.rmse_vs_naive(scored, "__pred", LAG1, TARGET)


def test_rows(rollup: DataFrame, segments: DataFrame, split_date: str = stages.SPLIT_DATE) -> DataFrame:
    cut = F.lit(split_date).cast("timestamp_ntz")
    return (attach_segments(rollup, segments)
            .where((F.col("visit_date") >= cut) & F.col(LAG1).isNotNull() & F.col(LAG2).isNotNull()))


def test_row_shares(rollup: DataFrame, segments: DataFrame, split_date: str = stages.SPLIT_DATE) -> DataFrame:
    """Segment shares over the same test visits the errors use."""
    return profiles.segment_shares(test_rows(rollup, segments, split_date))


def lag_model_forecast(rollup: DataFrame, segments: DataFrame, model: SegmentLinearModel,
                       periods: int = FORECAST_PERIODS) -> DataFrame:
    """Recursive forecast from each store's latest visit: lag 1 = its actual, lag 2 = its lag 1."""
    latest = attach_segments(lags.latest_rows(rollup), segments)
    return forecast.recursive_linear_forecast(latest, model, LAG1, LAG2, periods,
                                              start_lag1=TARGET, start_lag2=LAG1)


def first_test_visits(rollup: DataFrame, n: int = BACKTEST_VISITS,
                      split_date: str = stages.SPLIT_DATE) -> DataFrame:
    """Each store's first ``n`` test visits, numbered, with the first one's lag as naive forecast."""
    test = rollup.where(F.col("visit_date") >= F.lit(split_date).cast("timestamp_ntz"))
    return lags.first_n_visits(test, n, TARGET, LAG1)


def lag_model_backtest(rollup: DataFrame, segments: DataFrame, model: SegmentLinearModel,
                       n: int = BACKTEST_VISITS, split_date: str = stages.SPLIT_DATE) -> DataFrame:
    """Walk each store's first ``n`` test visits feeding predictions back as lags.

    Start lags come from the first test visit; the prediction at horizon h is the h-th step of
    the recursion, computed per row from the store's start lags.
    """
    from pyspark.sql import Window
    visits = attach_segments(first_test_visits(rollup, n, split_date), segments)
    w = Window.partitionBy("address1").orderBy("horizon").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    visits = visits.withColumn("__l1", F.first(LAG1).over(w)).withColumn("__l2", F.first(LAG2).over(w))
    const, a1, a2 = recursion_terms(model, LAG1, LAG2)
    path = linear_recursion(F.col("__l1"), F.col("__l2"), const, a1, a2, n)
    return visits.select("address1", "horizon", "cluster", "visit_date", "actual",
                         F.element_at(path, F.col("horizon")).alias("predicted"), "naive")


def store_forecast_dates(stores: DataFrame, forecasts: DataFrame,
                         periods: int = FORECAST_PERIODS) -> DataFrame:
    """Forecasts with their projected visit dates (last visit + period x cadence)."""
    dates = forecast.projected_visits(stores, periods)
    return forecasts.join(dates, ["address1", "period"], "inner")


def lag_model_window_totals(rollup: DataFrame, stores: DataFrame, segments: DataFrame,
                            model: SegmentLinearModel, start: str = WINDOW_START,
                            end: str = WINDOW_END, periods: int = FORECAST_PERIODS) -> DataFrame:
    """Per store: forecast loss over [start, end] with its zip code and state."""
    fc = store_forecast_dates(stores, lag_model_forecast(rollup, segments, model, periods), periods)
    totals = forecast.window_total(fc, start, end)
    return totals.join(stores.select("address1", "zip_code", "state"), "address1", "left")


def store_projected_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each store's next five visit dates at its average cadence after its last visit."""
    return forecast.projected_visits(stages.stores(spark, base_dir), FORECAST_PERIODS)


def store_first_test_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each store's first twelve test visits with the naive forecast frozen at the first."""
    return first_test_visits(stages.Stages(spark, base_dir).visit_losses).select(
        "address1", "horizon", "visit_date", "actual", "naive")


def store_window_totals(spark: SparkSession, base_dir: str, start: str = WINDOW_START,
                        end: str = WINDOW_END) -> DataFrame:
    """Per store: expected loss over [start, end] from its segment's lag-model forecasts."""
    from stocktake.plans.segmentation import store_segments
    st = stages.Stages(spark, base_dir)
    stores, rollup = st.stores, st.visit_losses
    segs = store_segments(spark, base_dir, st).cache()
    model = fit_lag_model(rollup, segs)
    return lag_model_window_totals(rollup, stores, segs, model, start, end)


def flagged_stores(spark: SparkSession, base_dir: str, start: str = WINDOW_START,
                   end: str = WINDOW_END, mult_over_min: float = 4.0,
                   amount_over_min: float = 100.0, and_or: str = "and") -> DataFrame:
    """Stores expected to lose far more than the best store of their zip code over a window.

    Stores are segmented by k-means; each segment's lag model forecasts five visits ahead from
    the store's latest visit, dated at its cadence; the window total is compared with the
    least positive total of the store's zip code.
    """
    totals = store_window_totals(spark, base_dir, start, end)
    return forecast.peer_flag(totals, mult_over_min, amount_over_min, and_or)
