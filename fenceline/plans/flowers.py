"""Jobs that scale and cluster the flower measurements. Species is never used as a feature."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, when

from fenceline.functions.missing import drop_missing, nan_to_null
from fenceline.operators.charts import compute_histogram_2d
from fenceline.operators.kmeans import (
    ELBOW_COUNTS,
    KMeansConfig,
    find_elbow,
    build_elbow_configs,
    refine_kmeans,
)
from fenceline.operators.profile import count_values
from fenceline.operators.reshape import melt, union_with_labels
from fenceline.operators.scaling import fit_scaler
from fenceline.operators.segments import Segments, fit_many_segments
from fenceline.session import run_concurrently
from fenceline.sources.outputs import OutputFolder
from fenceline.sources.tables import FLOWERS
from fenceline.sources.workspace import create_local_df

MEASURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")
LENGTH_FEATURES = ("sepal_length", "petal_length")
LENGTH_AND_WIDTH_FEATURES = (*LENGTH_FEATURES, "petal_width")

# Maps each feature set to its label in the output.
FEATURE_SETS = {LENGTH_FEATURES: "2d", LENGTH_AND_WIDTH_FEATURES: "3d"}

SPECIES_COUNT = 3

# Initial centroids (scaled sepal and petal length) for reproducible clustering.
PRESET_CENTRES = ((0.17, 0.13), (0.47, 0.53), (0.83, 0.89))

_SPECIES_CLUSTERINGS = [
    KMeansConfig(features, SPECIES_COUNT) for features in FEATURE_SETS
]
_ELBOW_CLUSTERINGS = [
    config for features in FEATURE_SETS for config in build_elbow_configs(features)
]

FittedModels = Mapping[KMeansConfig, Segments]


def _with_clusters(flowers: DataFrame, models: FittedModels) -> DataFrame:
    """Add a cluster column per feature set. Both are null for a row that is missing a feature of either set."""
    flowers = nan_to_null(
        flowers.select("flower_id", *LENGTH_AND_WIDTH_FEATURES, "species")
    )
    has_all_features = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in LENGTH_AND_WIDTH_FEATURES)
    )
    for config in _SPECIES_CLUSTERINGS:
        cluster_col = f"cluster_{FEATURE_SETS[config.features]}"
        flowers = (
            models[config]
            .assign(flowers, cluster_col)
            .withColumn(cluster_col, when(has_all_features, col(cluster_col)))
        )
    return flowers


def _unpivot_assignments(
    clustered_df: DataFrame, id_columns: Sequence[str]
) -> DataFrame:
    """Unpivot the cluster columns into one row per flower and ``feature_set``, with the assigned ``cluster``."""
    cluster_columns = {name: f"cluster_{name}" for name in FEATURE_SETS.values()}
    return melt(
        clustered_df, id_columns, cluster_columns, "feature_set", "cluster", "int"
    )


def _count_species_by_cluster(clustered_df: DataFrame) -> DataFrame:
    assignments = _unpivot_assignments(clustered_df, ["species"])
    species_total = F.sum("n").over(Window.partitionBy("feature_set", "species"))
    counts = count_values(assignments, "feature_set", "cluster", "species").withColumn(
        "species_total", species_total
    )
    return counts.withColumn("share", col("n") / col("species_total"))


def _build_elbow_curves(models: FittedModels, output: OutputFolder) -> DataFrame:
    """The inertia of every model of the sweep. The models themselves go to ``elbow_models.json``."""
    elbow_models = {
        (FEATURE_SETS[config.features], config.k): models[config]
        for config in _ELBOW_CLUSTERINGS
    }
    output.save(
        "elbow_models",
        {
            f"{name}/{k}": segments.to_json()
            for (name, k), segments in elbow_models.items()
        },
    )
    rows = [
        (name, k, segments.model.n, segments.model.inertia)
        for (name, k), segments in elbow_models.items()
    ]
    return create_local_df(
        output.spark, rows, "feature_set string, k int, n bigint, inertia double"
    )


def minmax_scale_flowers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Min-max scale the four measurements to [0, 1]. Missing values stay null."""
    flowers = FLOWERS.read(spark, source_dir)
    return fit_scaler(flowers, MEASURES).transform(flowers)


def flower_species_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a 2D histogram of sepal and petal length per species, to show how the species overlap."""
    return compute_histogram_2d(
        FLOWERS.read(spark, source_dir), *LENGTH_FEATURES, by=["species"]
    )


def flower_elbow(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the inertia for k = 2 to 14 on both scaled feature sets. All 26 fits share their passes over the data.

    Writes each model's centroids to ``elbow_models.json``.
    """
    return _build_elbow_curves(
        fit_many_segments(FLOWERS.read(spark, source_dir), _ELBOW_CLUSTERINGS),
        OutputFolder(spark, output_dir),
    )


def segment_flowers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit k-means with k = 3 on both scaled feature sets and add the cluster assignments to the unscaled rows.

    Writes ``elbow``, ``elbow_models.json`` and ``species_by_cluster``.
    """
    output = OutputFolder(spark, output_dir)
    flowers = FLOWERS.read(spark, source_dir)
    models = fit_many_segments(flowers, [*_SPECIES_CLUSTERINGS, *_ELBOW_CLUSTERINGS])
    clustered_df = _with_clusters(flowers, models)
    run_concurrently(
        spark,
        lambda: output.write("elbow", _build_elbow_curves(models, output)),
        lambda: output.write(
            "species_by_cluster", _count_species_by_cluster(clustered_df)
        ),
    )
    return clustered_df


def flower_cluster_species(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-tabulate the three fitted clusters against the recorded species labels."""
    flowers = FLOWERS.read(spark, source_dir)
    return _count_species_by_cluster(
        _with_clusters(flowers, fit_many_segments(flowers, _SPECIES_CLUSTERINGS))
    )


def species_scatter_by_cluster(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a 2D histogram of unscaled sepal and petal length per species and fitted cluster.

    All plots share the same axes, and each row includes its cluster's centroid in scaled units. Flowers with a
    null species are clustered but not plotted.
    """
    flowers = FLOWERS.read(spark, source_dir)
    models = fit_many_segments(flowers, _SPECIES_CLUSTERINGS)
    assignments = _unpivot_assignments(
        _with_clusters(flowers, models), ["species", *LENGTH_FEATURES]
    )
    histogram = compute_histogram_2d(
        assignments, *LENGTH_FEATURES, by=["feature_set", "cluster", "species"]
    )
    clusters = {
        FEATURE_SETS[config.features]: segments.model.clusters(spark)
        for config, segments in models.items()
    }
    centroids = union_with_labels("feature_set", clusters).selectExpr(
        "feature_set",
        "cluster",
        *(f"{name} AS centre_{name}" for name in LENGTH_AND_WIDTH_FEATURES),
    )
    # Safe to broadcast: there are only three centroids for each of the two feature sets.
    return histogram.join(broadcast(centroids), ["feature_set", "cluster"])


def choose_cluster_count(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Choose the number of clusters ``k`` with the elbow method and assign each flower to a cluster.

    The inertia curve uses the three scaled features, and the elbow is the point furthest below the line between
    its endpoints. The curve starts at k = 1 so that k = 2 can be selected. Flowers with a missing feature get a
    null cluster. Writes the curve and the chosen ``k`` to ``choice.json``.
    """
    flowers = nan_to_null(
        FLOWERS.read(spark, source_dir).select(
            "flower_id", *LENGTH_AND_WIDTH_FEATURES, "species"
        )
    )
    models = fit_many_segments(
        flowers, build_elbow_configs(LENGTH_AND_WIDTH_FEATURES, [1, *ELBOW_COUNTS])
    )
    models_by_k = {config.k: segments for config, segments in models.items()}
    inertia_by_k = {k: segments.model.inertia for k, segments in models_by_k.items()}
    k = find_elbow(inertia_by_k)
    OutputFolder(spark, output_dir).report("choice", {"k": k, "inertia": inertia_by_k})
    return models_by_k[k].assign(flowers.withColumn("k", lit(k)))


def kmeans_from_given_centres(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run k-means to convergence on the scaled lengths, using fixed initial centroids for reproducibility."""
    flowers = drop_missing(FLOWERS.read(spark, source_dir), *LENGTH_FEATURES)
    return refine_kmeans(
        fit_scaler(flowers, LENGTH_FEATURES).transform(flowers),
        LENGTH_FEATURES,
        PRESET_CENTRES,
    ).clusters(spark)
