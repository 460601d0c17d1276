"""End-to-end exploratory analysis of the valuation error, from source tables to a report folder."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fenceline.operators.reshape import union_all
from fenceline.plans import error_analysis, error_charts
from fenceline.plans.cleaning import write_training_set
from fenceline.plans.extract import acquire_latest_snapshot
from fenceline.plans.homes import Homes
from fenceline.session import run_concurrently
from fenceline.sources.outputs import OutputFolder

# Chart table builders, keyed by the name of the equivalent standalone job.
CHARTS = {
    "histogram_all_columns": error_charts.build_column_histograms,
    "error_ratio_histogram": error_charts.build_error_ratio_histogram,
    "error_box_stats": error_charts.build_error_box_plots,
    "value_error_density": error_charts.build_value_error_grids,
    "value_map_grid": error_charts.build_value_map,
    "pearson_matrix": error_charts.build_correlation_matrix,
    "feature_error_profile": error_charts.build_error_profile,
}

# Maps each hypothesis test to its function and test statistic column.
_TESTS = {
    "levene_county_error": (error_analysis.run_county_levene_test, "w"),
    "anova_county_error": (error_analysis.run_county_anova, "f"),
    "spearman_error_value": (error_analysis.run_value_spearman_test, "rho"),
    "anova_bedroom_error": (error_analysis.run_bedroom_anova, "f"),
}


def _summarize_test(homes: Homes, name: str) -> DataFrame:
    run_test, statistic_col = _TESTS[name]
    result = run_test(homes).withColumnRenamed(statistic_col, "statistic")
    return result.select(
        lit(name).alias("test_name"), "n", "statistic", "p", "reject_null"
    )


def exploration_report(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Clean and split the homes once, write all chart tables and test results, and return the four test results.

    Writes ``training_set`` (CSV), one table per chart, ``explore_error_drivers`` and ``verdicts``.
    Each output becomes visible only when its write commits, and a rerun overwrites it. ``status.json`` reports
    ``complete`` only while all outputs come from the same successful run.
    """
    output = OutputFolder(spark, output_dir)
    homes = Homes.from_extract(acquire_latest_snapshot(spark, source_dir, cache_dir))
    # Accessing the last stage's fences initializes every lazy stage before the concurrent tasks share them.
    status = {
        "error_ratio_fences": asdict(homes.ratio_fences),
        "split_sizes": homes.split.sizes,
    }
    output.report("status", {"complete": False, **status})

    def write_test_results() -> DataFrame:
        test_results = run_concurrently(
            spark, *(partial(_summarize_test, homes, name) for name in _TESTS)
        )
        return output.write("verdicts", union_all(test_results))

    def write_chart(name: str) -> None:
        output.write(name, CHARTS[name](homes))

    test_results, *_ = run_concurrently(
        spark,
        write_test_results,
        lambda: write_training_set(homes, output),
        lambda: output.write(
            "explore_error_drivers", error_analysis.find_high_error_areas(homes, output)
        ),
        *(partial(write_chart, name) for name in CHARTS),
    )
    output.report("status", {"complete": True, **status})
    return test_results
