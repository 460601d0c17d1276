"""Jobs that cluster customers into five segments by age, income and spending score."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from fenceline.functions.missing import drop_missing
from fenceline.operators.charts import compute_histogram_2d
from fenceline.operators.kmeans import KMeansConfig, fit_kmeans_models
from fenceline.operators.outliers import trim_outliers
from fenceline.operators.reshape import melt
from fenceline.operators.scaling import fit_scaler
from fenceline.operators.segments import Segments, fit_segments
from fenceline.operators.splitting import TRAIN, select_split, split_rows
from fenceline.plans.customer_exports import get_accepted_lines
from fenceline.plans.customers import CUSTOMER_KEY, MEASURES
from fenceline.sources.outputs import OutputFolder
from fenceline.sources.tables import CUSTOMER_LINES, CUSTOMERS
from fenceline.sources.workspace import materialize

SEGMENT_COUNT = 5


def fit_customer_segments(customers_df: DataFrame) -> Segments:
    """Fit five k-means segments on the three scaled measures, skipping customers with a missing measure."""
    return fit_segments(customers_df, MEASURES, SEGMENT_COUNT)


def customer_segment_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit five segments on the scaled measures, and return each segment's size and centroid in original units."""
    segments = fit_customer_segments(CUSTOMERS.read(spark, source_dir))
    centroid_columns = {
        name: segments.centre(col("cluster"), name) for name in MEASURES
    }
    customer_count = lit(segments.model.n).cast("bigint")
    return segments.model.clusters(spark).withColumns(
        {**centroid_columns, "customers_used": customer_count}
    )


def assign_held_out_customers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit five segments on the trimmed training set only, and assign the customers of all three splits to them.

    Measures and centroids are in scaled units. Writes ``segments.json`` for ``Segments.from_json``.
    """
    customers_df = split_rows(
        trim_outliers(CUSTOMERS.read(spark, source_dir), MEASURES), CUSTOMER_KEY
    )
    segments = fit_customer_segments(select_split(customers_df, TRAIN))
    OutputFolder(spark, output_dir).save("segments", segments.to_json())
    assigned_df = segments.scaler.transform(
        segments.assign(customers_df, distance="squared_distance")
    )
    centroid_columns = (
        segments.model.coordinate(col("cluster"), name).alias(f"centre_{name}")
        for name in MEASURES
    )
    return assigned_df.select(
        CUSTOMER_KEY,
        "split",
        *MEASURES,
        "cluster",
        *centroid_columns,
        "squared_distance",
    )


def _cluster_raw_and_scaled(spark: SparkSession, source_dir: str) -> DataFrame:
    accepted_df = get_accepted_lines(CUSTOMER_LINES.read(spark, source_dir))
    complete_df = materialize(
        drop_missing(accepted_df, *MEASURES).select("line_id", CUSTOMER_KEY, *MEASURES)
    )
    features_df = fit_scaler(complete_df, MEASURES).transform(complete_df, "_scaled")
    feature_sets = (MEASURES, tuple(f"{name}_scaled" for name in MEASURES))
    raw_model, scaled_model = fit_kmeans_models(
        features_df,
        [KMeansConfig(features, SEGMENT_COUNT) for features in feature_sets],
    ).values()
    return features_df.withColumns(
        {"cluster_raw": raw_model.cluster(), "cluster_scaled": scaled_model.cluster()}
    )


def segment_customers_raw_and_scaled(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the exported customers separately on raw and scaled measures to show the effect of scaling.

    Writes ``cluster_overlap``: the row count for each pair of raw and scaled clusters.
    """
    clustered_df = _cluster_raw_and_scaled(spark, source_dir)
    overlap_df = clustered_df.groupBy("cluster_raw", "cluster_scaled").agg(
        count("*").alias("n")
    )
    OutputFolder(spark, output_dir).write("cluster_overlap", overlap_df)
    return clustered_df


def customer_cluster_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a 2D histogram of income and spending score for each raw and scaled cluster of exported customers."""
    clustered_df = _cluster_raw_and_scaled(spark, source_dir)
    axes = ["annual_income", "spending_score"]
    cluster_columns = {"raw": "cluster_raw", "scaled": "cluster_scaled"}
    return compute_histogram_2d(
        melt(clustered_df, axes, cluster_columns, "space", "cluster", "int"),
        *axes,
        by=["space", "cluster"],
    )
