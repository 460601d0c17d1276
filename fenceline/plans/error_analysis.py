"""Jobs that run hypothesis tests to identify drivers of the valuation error."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    when,
)

from fenceline.functions.codes import extract_census_tract
from fenceline.functions.missing import drop_missing
from fenceline.functions.valuation import build_error_metrics
from fenceline.operators import moments
from fenceline.operators.correlation import estimate_rank_correlations, spearman
from fenceline.operators.segments import fit_segments
from fenceline.operators.significance import (
    anova,
    anova_by_factors,
    significance_direction,
    group_t_tests,
    levene,
    significantly_above,
    t_tests_against_expected,
)
from fenceline.operators.splitting import TEST, TRAIN, VALIDATE, select_split
from fenceline.plans.extract import LABEL_COLUMNS, read_extract
from fenceline.plans.homes import Homes
from fenceline.sources.outputs import OutputFolder
from fenceline.sources.workspace import materialize

# The counties compared by Levene's test, and the bedroom counts compared by ANOVA.
LEVENE_COUNTIES = ("Ventura", "Orange")
BEDROOM_COUNTS = range(1, 10)

# The features that are screened for a rank correlation with the absolute error.
RANKED_FEATURES = (
    "bathrooms",
    "bedrooms",
    "calculatedfinishedsquarefeet",
    "latitude",
    "longitude",
    "lotsize",
    "yearbuilt",
    "structuretaxvaluedollarcnt",
    "tax_value",
    "landtaxvaluedollarcnt",
)

# The features and cluster count for clustering homes. The error is never used as a feature.
LOCATION_AND_AGE_FEATURES = ("latitude", "longitude", "yearbuilt")
HOME_CLUSTER_COUNT = 5


def run_county_levene_test(homes: Homes) -> DataFrame:
    """Compute the :func:`levene_county_error` result for homes that are already loaded."""
    return levene(
        homes.train.filter(col("county").isin(*LEVENE_COUNTIES)), "logerror", "county"
    )


def run_county_anova(homes: Homes) -> DataFrame:
    """Compute the :func:`anova_county_error` result for homes that are already loaded."""
    return anova(homes.train, "inverselogerror", "county")


def run_value_spearman_test(homes: Homes) -> DataFrame:
    """Compute the :func:`spearman_error_value` result for homes that are already loaded."""
    return spearman(homes.train, "logerror", "tax_value")


def run_bedroom_anova(homes: Homes) -> DataFrame:
    """Compute the :func:`anova_bedroom_error` result for homes that are already loaded."""
    return anova(
        homes.zipped.filter(col("bedrooms").isin(*BEDROOM_COUNTS)),
        "logerror",
        "bedrooms",
    )


class _AreaTests:
    """One-sample t-tests of each zip and census tract against the mean error of its ``split`` and ``area_kind``.

    The input is scanned once. Homes without a valid census code get a null tract, which is counted but not tested.
    """

    def __init__(self, homes: DataFrame):
        areas_df = homes.select(
            "split",
            "logerror",
            col("regionidzip").cast("string").alias("zip"),
            extract_census_tract(col("censustractandblock")).alias("tract"),
        ).unpivot(["split", "logerror"], ["zip", "tract"], "area_kind", "area")
        self._groups = materialize(
            moments.compute_group_moments(
                areas_df, "logerror", ["split", "area_kind", "area"]
            )
        )
        pooled_df = self._groups.groupBy(
            "split", "area_kind", isnotnull("area").alias("is_known")
        ).agg(*moments.build_pooled_aggregates(), count("area").alias("areas"))
        # Safe to collect: at most two rows for each combination of three splits and two area kinds.
        self._totals = pooled_df.withColumn("mean", moments.mean()).collect()

    def coverage(self) -> dict[str, int]:
        return {
            "zips_tested": sum(
                row.areas for row in self._totals if row.area_kind == "zip"
            ),
            "rows_without_census_code": sum(
                row.n for row in self._totals if not row.is_known
            ),
        }

    def overall_mean(self) -> Column:
        mean_exprs = (
            when(
                (col("split") == row.split) & (col("area_kind") == row.area_kind),
                row.mean,
            )
            for row in self._totals
            if row.is_known
        )
        return coalesce(*mean_exprs, lit(None).cast("double"))

    def results(self) -> DataFrame:
        groups_df = self._groups.filter("area IS NOT NULL").withColumn(
            "overall_mean", self.overall_mean()
        )
        return t_tests_against_expected(groups_df, "overall_mean").selectExpr(
            "split",
            "area_kind",
            "area",
            "n",
            "mean AS mean_logerror",
            "overall_mean",
            "t",
            "p",
        )

    def flagged(self) -> DataFrame:
        return select_split(self.results(), TRAIN).filter(significantly_above())


def find_high_error_areas(homes: Homes, output: OutputFolder) -> DataFrame:
    """Return the zips and tracts whose mean error is significantly above the overall mean for their area kind."""
    area_tests = _AreaTests(homes.zipped.withColumn("split", lit(TRAIN)))
    output.report("area_coverage", area_tests.coverage())
    return area_tests.flagged()


def levene_county_error(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test whether the error in the training set has equal variance in Ventura and Orange counties."""
    return run_county_levene_test(Homes.from_sources(spark, source_dir))


def anova_county_error(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test whether the mean error ratio in the training set differs between counties."""
    return run_county_anova(Homes.from_sources(spark, source_dir))


def spearman_error_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test for a rank correlation between the error and the assessed value in the training set."""
    return run_value_spearman_test(Homes.from_sources(spark, source_dir, ["tax_value"]))


def anova_bedroom_error(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test whether the mean error in the trimmed training set differs by bedroom count (one to nine)."""
    return run_bedroom_anova(
        Homes.from_sources(spark, source_dir, ["bedrooms", "regionidzip"])
    )


def explore_error_drivers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the zips and census tracts where homes in the trimmed training set are significantly overvalued.

    Writes ``area_coverage.json``: the number of zips tested and of homes without a valid census code.
    """
    homes = Homes.from_sources(
        spark, source_dir, ["regionidzip", "censustractandblock"]
    )
    return find_high_error_areas(homes, OutputFolder(spark, output_dir))


def confirm_error_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retest the areas flagged as overvalued in the training set on the validate and test splits.

    Testing hundreds of areas yields false positives, which this check exposes. The held-out homes are trimmed using
    the training set's fences. Every flagged area gets one row per held-out split, even if it has no homes there.
    """
    homes = Homes.from_sources(
        spark, source_dir, ["regionidzip", "censustractandblock"]
    )
    trimmed_df = homes.labelled.withColumns(
        build_error_metrics(col("logerror"))
    ).filter(homes.ratio_fences.contain())
    area_tests = _AreaTests(drop_missing(trimmed_df, "regionidzip"))
    held_out_split = explode(lit([VALIDATE, TEST])).alias("split")
    flagged_df = area_tests.flagged().select(
        "area_kind", "area", held_out_split, col("t").alias("train_t")
    )
    retested_df = flagged_df.join(
        area_tests.results(), ["area_kind", "area", "split"], "left"
    ).fillna({"n": 0})
    return retested_df.withColumns(
        {"overall_mean": area_tests.overall_mean(), "confirmed": significantly_above()}
    )


def anova_by_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a one-way ANOVA of the error for each of the extract's seven categorical label columns."""
    return anova_by_factors(
        read_extract(spark, source_dir, ["logerror", *LABEL_COLUMNS]),
        "logerror",
        LABEL_COLUMNS,
    )


def zip_error_scan_both_ways(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test whether each zip in the extract has a mean error significantly above or below the overall mean."""
    t_tests_df = group_t_tests(
        read_extract(spark, source_dir, ["regionidzip", "logerror"]),
        "logerror",
        "regionidzip",
    )
    return t_tests_df.withColumnRenamed("mean", "mean_logerror").withColumn(
        "verdict", significance_direction()
    )


def approx_rank_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the rank correlation of ten features of the extract with the absolute error, to within 0.01."""
    extract_df = read_extract(spark, source_dir, [*RANKED_FEATURES, "logerror"])
    features_df = materialize(
        extract_df.select(*RANKED_FEATURES, F.abs("logerror").alias("abslogerror"))
    )
    return estimate_rank_correlations(features_df, RANKED_FEATURES, "abslogerror")


def property_cluster_error(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster the trimmed training set by location and age, and test each cluster for an above-average error."""
    trimmed_df = Homes.from_sources(
        spark, source_dir, LOCATION_AND_AGE_FEATURES
    ).trimmed
    homes_df = drop_missing(trimmed_df, *LOCATION_AND_AGE_FEATURES).select(
        "parcelid", *LOCATION_AND_AGE_FEATURES, "logerror"
    )
    clustered_df = fit_segments(
        homes_df, LOCATION_AND_AGE_FEATURES, HOME_CLUSTER_COUNT
    ).assign(homes_df)
    t_tests_df = group_t_tests(clustered_df, "logerror", "cluster").select(
        "cluster",
        col("t").alias("cluster_t"),
        col("p").alias("cluster_p"),
        significantly_above().alias("above_average"),
    )
    # Broadcast the test results, which have only one row for each of the five clusters.
    return clustered_df.join(broadcast(t_tests_df), "cluster", "left").select(
        *homes_df.columns, *t_tests_df.columns
    )
