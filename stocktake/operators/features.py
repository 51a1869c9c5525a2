"""Feature preparation: feature lists, roles, splits and scaling.

Scaling statistics are learned on training rows with one aggregate pass and applied to any
frame as plain column arithmetic, so scoring never recomputes them from the rows it scores.
"""

from __future__ import annotations

import json

from pyspark import StorageLevel, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocktake.functions.roles import EPOCH, INDICATOR, MEASURE, MODEL_ROLES, roles

# Targets and columns known only after the visit (they leak the answer).
LEAKAGE_COLUMNS = (
    "shrink_value", "shrink_to_sales_value_pct", "shrink_value_out",
    "shrink_to_sales_value_pct_out", "shrink_value_ex_del", "shrink_to_sales_value_pct_ex_del",
    "qty_inv_out", "qty_shrink", "qty_shrink_ex_del", "qty_shrink_out", "qty_end_inventory",
    "qty_f", "qty_out", "qty_ex_del", "qty_n", "qty_delivery", "qty_o", "qty_d",
    "qty_shrink_per_day", "shrink_value_per_day", "qty_start_inventory",
)

# Store-forecast features known before a visit; chain indicators are added from the schema.
FORECAST_FEATURES = (
    "FD_ratio", "LAPOP1_10", "POP2010", "avg_UPC_per_visit", "days_between_visits",
    "dens_sq_mile", "unemp_rate", "qty_POG_limit", "unit_price",
    "shrink_value_per_day_lag1_by_store", "shrink_value_per_day_lag2_by_store",
)
CHAIN_INDICATOR_PREFIX = "customer_id_"


def features_and_target(schema: T.StructType, target: str = "qty_shrink_per_day",
                        non_features=LEAKAGE_COLUMNS) -> list[str]:
    """Feature columns: every column not in ``non_features``, sorted by code point.

    The target must itself be one of the non-features, else the target would leak.
    """
    if target not in non_features:
        raise ValueError(f"target {target!r} must be listed among the non-feature columns")
    excluded = set(non_features)
    return sorted((f.name for f in schema.fields if f.name not in excluded),
                  key=lambda n: n.encode("utf-8"))


def select_by_role(schema: T.StructType, features) -> list[tuple[str, str, bool]]:
    """(feature, role, model_input) for each feature; models take measures and indicators."""
    return [(n, r, r in MODEL_ROLES) for n, r in roles(schema, list(features)).items()]


def model_inputs(schema: T.StructType, target: str = "qty_shrink_per_day",
                 non_features=LEAKAGE_COLUMNS) -> list[str]:
    """Model input columns in feature order: measures and indicators among the features."""
    feats = features_and_target(schema, target, non_features)
    return [n for n, _, use in select_by_role(schema, feats) if use]


def select_forecast_features(columns, fixed=FORECAST_FEATURES,
                             prefix: str = CHAIN_INDICATOR_PREFIX) -> list[str]:
    """The fixed forecast features plus every chain indicator, each exactly once."""
    present = set(columns)
    missing = [c for c in fixed if c not in present]
    if missing:
        raise ValueError(f"forecast features missing from the input: {missing}")
    out = list(dict.fromkeys(list(fixed) + [c for c in columns if c.startswith(prefix)]))
    return out


def time_split(df: DataFrame, split_date: str, date_col: str = "visit_date",
               part_col: str = "part") -> DataFrame:
    """Tag rows 'train' (date before ``split_date``) or 'test' (on or after it)."""
    cut = F.lit(split_date).cast("timestamp_ntz")
    return df.withColumn(part_col, F.when(F.col(date_col) < cut, "train").otherwise("test"))


def stratified_split(df: DataFrame, segment_col: str = "cluster", test_fraction: float = 0.2,
                     seed: int = 42, part_col: str = "part", bucket_bits: int = 16, keep=None) -> DataFrame:
    """Seeded split with exactly round(test_fraction * n) test rows (half up) per segment.

    Each row gets a 64-bit hash of the seed and its values other than floating-point ones, whose last
    digits depend on how rows were partitioned when means were taken; in each segment the rows with
    the smallest hashes are test. The rank is computed without a per-segment window: rows
    are ranked inside (segment, hash bucket) and offset by the counts of earlier buckets,
    which come from a small aggregate. The result depends only on the seed and the values.

    Only the columns ``keep`` are returned, by default all of them. They are persisted with their hash,
    so that the rows are computed once for the counts and the ranks.
    """
    value_cols = [F.col(c) for c, kind in df.dtypes if kind not in ("double", "float")]
    h = F.xxhash64(F.lit(seed), *value_cols)
    shift = 64 - bucket_bits
    hashed = df.select(*(df.columns if keep is None else dict.fromkeys([segment_col, *keep])), h.alias("__h"))
    tagged = hashed.persist(StorageLevel.MEMORY_AND_DISK).withColumn(
        "__b", F.shiftrightunsigned(F.col("__h").bitwiseXOR(F.lit(-(2 ** 63))), shift))
    counts = tagged.groupBy(segment_col, "__b").agg(F.count(F.lit(1)).alias("__cnt"))
    seg_w = Window.partitionBy(segment_col)
    offsets = counts.select(
        segment_col, "__b",
        (F.sum("__cnt").over(seg_w.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__before"),
        F.sum("__cnt").over(seg_w).alias("__seg_n"))
    ranked = (tagged.join(offsets, [segment_col, "__b"], "left")
              .withColumn("__rank", F.coalesce(F.col("__before"), F.lit(0)) + F.row_number().over(
                  Window.partitionBy(segment_col, "__b").orderBy("__h"))))
    n_test = F.floor(F.col("__seg_n") * F.lit(test_fraction) + F.lit(0.5))
    return (ranked.withColumn(part_col, F.when(F.col("__rank") <= n_test, "test").otherwise("train"))
            .drop("__h", "__b", "__before", "__seg_n", "__rank", "__cnt"))


def _least(cols):
    return cols[0] if len(cols) == 1 else F.least(*cols)


def _greatest(cols):
    return cols[0] if len(cols) == 1 else F.greatest(*cols)


def shared_minmax(df: DataFrame, columns) -> DataFrame:
    """Scale ``columns`` to [0, 1] with one minimum and maximum shared by all of them."""
    stats = df.agg(_least([F.min(c) for c in columns]).alias("lo"),
                   _greatest([F.max(c) for c in columns]).alias("hi")).first()
    return apply_minmax(df, columns, stats["lo"], stats["hi"])


def apply_minmax(df: DataFrame, columns, lo, hi) -> DataFrame:
    if lo is None or hi is None or hi == lo:
        return df.withColumns({c: F.lit(None).cast("double") for c in columns})
    span = float(hi) - float(lo)
    return df.withColumns({c: (F.col(c).cast("double") - F.lit(float(lo))) / F.lit(span)
                           for c in columns})


def standardize_stats(df: DataFrame, columns) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation of each column, in one aggregate."""
    if not columns:
        return {}
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__m"), F.stddev_pop(c).alias(f"{c}__s")]
    row = df.agg(*aggs).first()
    return {c: (row[f"{c}__m"], row[f"{c}__s"]) for c in columns}


def apply_standardize(df: DataFrame, stats, prefix: str = "") -> DataFrame:
    """z = (x - mean) / sd in column ``prefix`` + name; a constant (or empty) column becomes 0."""
    out = {}
    for c, (mean, sd) in stats.items():
        if mean is None or sd is None or sd == 0:
            out[prefix + c] = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            out[prefix + c] = (F.col(c).cast("double") - F.lit(float(mean))) / F.lit(float(sd))
    return df.withColumns(out)


def standardize(df: DataFrame, columns) -> DataFrame:
    """Z-score ``columns`` with their own mean and population deviation."""
    return apply_standardize(df, standardize_stats(df, columns))


class _ScalerParams(Params):
    standardizeMeasures = Param(Params._dummy(), "standardizeMeasures",
                                "z-score measure columns", TypeConverters.toBoolean)
    scaleEpochs = Param(Params._dummy(), "scaleEpochs",
                        "scale epoch columns to [0, 1] with one shared range",
                        TypeConverters.toBoolean)
    measureCols = Param(Params._dummy(), "measureCols", "measure columns (default: by role)",
                        TypeConverters.toListString)
    epochCols = Param(Params._dummy(), "epochCols", "epoch columns (default: by role)",
                      TypeConverters.toListString)
    outputPrefix = Param(Params._dummy(), "outputPrefix", "prefix of the z-scored columns' names; "
                         "with one, the values in their own units stay", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(standardizeMeasures=True, scaleEpochs=True, measureCols=[], epochCols=[],
                         outputPrefix="")


class FeatureScaler(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns z-score statistics for measures and one shared range for epochs (one pass).

    With both steps off the fitted model is the identity.
    """

    @keyword_only
    def __init__(self, *, standardizeMeasures=True, scaleEpochs=True, measureCols=None,
                 epochCols=None, outputPrefix=None):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _columns(self, df: DataFrame):
        r = roles(df.schema)
        measures = self.getOrDefault("measureCols") or [c for c, x in r.items() if x == MEASURE]
        epochs = self.getOrDefault("epochCols") or [c for c, x in r.items() if x == EPOCH]
        return measures, epochs

    def _fit(self, df: DataFrame) -> "FeatureScalerModel":
        measures, epochs = self._columns(df)
        std = self.getOrDefault("standardizeMeasures")
        scale = self.getOrDefault("scaleEpochs")
        aggs = []
        if std:
            for c in measures:
                aggs += [F.avg(c).alias(f"m{len(aggs)}"), F.stddev_pop(c).alias(f"s{len(aggs)}")]
        if scale and epochs:
            aggs += [_least([F.min(c) for c in epochs]).alias("__lo"),
                     _greatest([F.max(c) for c in epochs]).alias("__hi")]
        stats = {"measures": {}, "epochs": [], "lo": None, "hi": None}
        if aggs:
            row = df.agg(*aggs).first()
            if std:
                for i, c in enumerate(measures):
                    stats["measures"][c] = [row[2 * i], row[2 * i + 1]]
            if scale and epochs:
                stats["epochs"] = list(epochs)
                stats["lo"], stats["hi"] = row["__lo"], row["__hi"]
        model = FeatureScalerModel(statsJson=json.dumps(stats))
        return self._copyValues(model)


class FeatureScalerModel(Model, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Applies saved scaling statistics; scoring new rows never uses their own statistics."""

    statsJson = Param(Params._dummy(), "statsJson", "learned statistics (JSON)",
                      TypeConverters.toString)

    @keyword_only
    def __init__(self, *, statsJson=None):
        super().__init__()
        self._setDefault(statsJson="{}")
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    @property
    def stats(self) -> dict:
        return json.loads(self.getOrDefault("statsJson"))

    def _transform(self, df: DataFrame) -> DataFrame:
        st = self.stats
        out = df
        if st.get("measures"):
            out = apply_standardize(out, {c: tuple(v) for c, v in st["measures"].items()
                                          if c in out.columns}, self.getOrDefault("outputPrefix"))
        if st.get("epochs"):
            out = apply_minmax(out, [c for c in st["epochs"] if c in out.columns],
                               st["lo"], st["hi"])
        return out


__all__ = [
    "LEAKAGE_COLUMNS", "FORECAST_FEATURES", "features_and_target", "select_by_role",
    "model_inputs", "select_forecast_features", "time_split", "stratified_split",
    "shared_minmax", "standardize", "standardize_stats", "apply_standardize", "FeatureScaler",
    "FeatureScalerModel", "INDICATOR",
]
