"""Store segmentation jobs: k-means segments, elbow data, principal components, lasso
feature choice and column-similarity diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.functions.roles import MODEL_ROLES, roles
from stocktake.operators import segments as seg
from stocktake.operators.features import standardize
from stocktake.plans import modeling, stages

SEGMENTS = 4
SEED = 42
# Store features tried for segmentation by the lasso screen.
LASSO_FEATURES = ("POP2010", "FD_ratio", "unemp_rate", "dens_sq_mile", "square_feet",
                  "avg_UPC_per_visit", "days_between_visits")
LASSO_TARGET = "shrink_value_per_day"
LASSO_ALPHA = 0.01
CLUSTER_THRESHOLD = 0.5


def fit_store_segments(stores: DataFrame, k: int = SEGMENTS, seed: int = SEED) -> seg.KMeansSegmentation:
    """K-means on the z-scored store means."""
    z = seg.zscored_store_features(stores)
    return seg.kmeans_segments(z, list(seg.SEGMENT_FEATURES), k=k, seed=seed)


def store_segments(spark: SparkSession, base_dir: str, st: stages.Stages | None = None) -> DataFrame:
    """Each store's segment (0..3, numbered by ascending centroid of quantity lost per day)."""
    st = st or stages.Stages(spark, base_dir)
    result = fit_store_segments(st.stores)
    return result.labelled.select("address1", "cluster")


def store_kmeans_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Within-cluster sum of squares for k = 1..12 on the z-scored store means."""
    z = seg.zscored_store_features(stages.stores(spark, base_dir))
    return seg.kmeans_sweep(spark, z, list(seg.SEGMENT_FEATURES), range(1, 13), seed=SEED)


def store_pca(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of each store on the first two principal components of its z-scored means."""
    z = seg.zscored_store_features(stages.stores(spark, base_dir)).cache()
    feats = list(seg.SEGMENT_FEATURES)
    mean, comps = seg.principal_components(z, feats, 2)
    return seg.project(z, feats, mean, comps)


def segment_silhouette(spark: SparkSession, stores: DataFrame, segments: DataFrame,
                       anchors: int | None = None, seed: int = SEED) -> DataFrame:
    """Mean Euclidean silhouette of a segmentation of the z-scored store means.

    Exact when ``anchors`` is None, else over a seeded sample of that many anchor stores.
    """
    z = seg.zscored_store_features(stores).join(segments.select("address1", "cluster"), "address1")
    n, k, m, value = seg.silhouette(z, list(seg.SEGMENT_FEATURES), anchors=anchors, seed=seed)
    if anchors is None:
        return spark.createDataFrame([(n, k, value)], "n_stores bigint, n_clusters int, silhouette double")
    return spark.createDataFrame([(n, m, value)], "n_stores bigint, n_anchors bigint, silhouette double")


def store_lasso_selection(spark: SparkSession, base_dir: str, alpha: float = LASSO_ALPHA) -> DataFrame:
    """Lasso of each store's mean loss value on its z-scored candidate features."""
    stores = stages.stores(spark, base_dir)
    feats = list(LASSO_FEATURES)
    data = stores.select(*feats, LASSO_TARGET).dropna()
    data = standardize(data.withColumns({f: F.col(f).cast("double") for f in feats}), feats).cache()
    _, beta = seg.lasso_coefficients(data, feats, LASSO_TARGET, alpha)
    rows = [(f, b, abs(b) > 1e-6) for f, b in zip(feats, beta)]
    return spark.createDataFrame(rows, "feature string, coefficient double, selected boolean")


def _model_columns(rows: DataFrame) -> list[str]:
    feats = modeling.features.features_and_target(rows.schema, modeling.VISIT_TARGET)
    r = roles(rows.schema, feats)
    return [c for c in feats if r[c] in MODEL_ROLES]


def feature_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cosine distance between every pair of model input columns over all visit rows."""
    rows = stages.lagged_by_category(spark, base_dir)
    return seg.column_distances(spark, rows, _model_columns(rows))


def feature_clusters(spark: SparkSession, base_dir: str, thresh: float = CLUSTER_THRESHOLD) -> DataFrame:
    """Groups of similar model input columns for single, complete and average linkage."""
    dist = feature_distances(spark, base_dir).collect()
    names = sorted({r["feature_a"] for r in dist} | {r["feature_b"] for r in dist})
    table = {(r["feature_a"], r["feature_b"]): r["distance"] for r in dist}
    out = []
    for method in ("single", "complete", "average"):
        groups = seg.agglomerate(names, table, thresh, method)
        out += [(method, n, g) for n, g in groups.items()]
    return spark.createDataFrame(out, "method string, feature string, group int")
