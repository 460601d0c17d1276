"""Jobs that compute chart data for home features and valuation error.

Each table has a builder that takes a ``Homes`` instance, so the exploration report can compute them all from one load.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number, struct

from fenceline.functions.missing import drop_missing
from fenceline.operators.charts import (
    compute_box_stats,
    compute_distributions,
    compute_feature_profile,
    compute_histogram_2d,
    compute_histograms,
)
from fenceline.operators.correlation import compute_correlation_matrix
from fenceline.operators.reshape import union_with_labels
from fenceline.plans.extract import read_extract
from fenceline.plans.homes import Homes

# Home features and error metrics that are plotted against each other.
PLOTTED_COLUMNS = (
    "bathrooms",
    "bedrooms",
    "calculatedbathnbr",
    "calculatedfinishedsquarefeet",
    "finishedsquarefeet12",
    "fips",
    "latitude",
    "longitude",
    "lotsize",
    "regionidzip",
    "yearbuilt",
    "structuretaxvaluedollarcnt",
    "tax_value",
    "landtaxvaluedollarcnt",
    "censustractandblock",
    "inverselogerror",
    "abslogerror",
)


def build_column_histograms(homes: Homes) -> DataFrame:
    """Compute a histogram for every column of ``homes.dated``."""
    return compute_distributions(homes.dated)


def build_error_ratio_histogram(homes: Homes) -> DataFrame:
    """Compute the histogram of the error ratio, excluding outliers."""
    return compute_histograms(homes.trimmed, ["inverselogerror"]).drop("column_name")


def build_error_box_plots(homes: Homes) -> DataFrame:
    """Compute the county and bedroom box plots in shared passes, numbering the boxes within each plot."""
    plot_inputs = {"county": homes.train, "bedrooms": homes.zipped}
    combined_df = union_with_labels(
        "plot",
        {
            by: drop_missing(df, by).select(by, "logerror")
            for by, df in plot_inputs.items()
        },
    )
    box_stats = compute_box_stats(
        combined_df.select(struct("plot", *plot_inputs).alias("key"), "logerror"),
        "logerror",
        "key",
    )
    box_number = row_number().over(Window.partitionBy("key.plot").orderBy("key"))
    return box_stats.select(
        "key.plot",
        box_number.alias("box"),
        "key.county",
        "key.bedrooms",
        *box_stats.drop("key").columns
    )


def build_value_error_grids(homes: Homes) -> DataFrame:
    """Compute per-county 2D histograms of assessed value against log error and against the trimmed error ratio."""
    plot_inputs = {"logerror": homes.train, "inverselogerror": homes.trimmed}
    return union_with_labels(
        "plot",
        {
            y: compute_histogram_2d(df, "tax_value", y, by=["county"])
            for y, df in plot_inputs.items()
        },
    )


def build_value_map(homes: Homes) -> DataFrame:
    """Compute the mean assessed value for each cell of a latitude/longitude grid."""
    histogram = compute_histogram_2d(
        homes.train, "latitude", "longitude", mean_of="tax_value"
    )
    return histogram.toDF(
        "latitude_bin",
        "longitude_bin",
        "latitude_lower",
        "longitude_lower",
        "n",
        "mean_tax_value",
    )


def build_correlation_matrix(homes: Homes) -> DataFrame:
    """Compute the full correlation matrix of the plotted columns."""
    return compute_correlation_matrix(homes.trimmed, PLOTTED_COLUMNS)


def build_error_profile(homes: Homes) -> DataFrame:
    """Compute the mean, min and max absolute error for each bin of each plotted column."""
    profile = compute_feature_profile(homes.zipped, PLOTTED_COLUMNS, "abslogerror")
    return profile.withColumnsRenamed(
        {"mean": "mean_error", "minimum": "min_error", "maximum": "max_error"}
    )


def histogram_all_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distribution of every ``Homes.dated`` column: ten bins, or one per distinct value for strings."""
    return build_column_histograms(Homes.from_extract(read_extract(spark, source_dir)))


def error_ratio_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a ten-bin histogram of the error ratio in the training set, excluding outliers."""
    return build_error_ratio_histogram(Homes.from_sources(spark, source_dir))


def error_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return log error box plot statistics by county (training set) and by bedroom count (trimmed training set)."""
    return build_error_box_plots(
        Homes.from_sources(spark, source_dir, ["bedrooms", "regionidzip"])
    )


def value_error_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return per-county 2D histograms of assessed value against log error and error ratio in the training set."""
    return build_value_error_grids(Homes.from_sources(spark, source_dir, ["tax_value"]))


def value_map_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mean assessed value of the training set on a 50x50 latitude/longitude grid."""
    return build_value_map(
        Homes.from_sources(spark, source_dir, ["latitude", "longitude", "tax_value"])
    )


def pearson_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the Pearson correlation matrix of the 17 plotted columns in the trimmed training set."""
    return build_correlation_matrix(
        Homes.from_sources(spark, source_dir, PLOTTED_COLUMNS)
    )


def feature_error_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return absolute error statistics per bin for each of the 17 plotted columns in the trimmed training set."""
    return build_error_profile(Homes.from_sources(spark, source_dir, PLOTTED_COLUMNS))
