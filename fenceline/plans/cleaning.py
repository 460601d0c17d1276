"""Jobs that profile, clean, split and scale the property data."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from fenceline.functions.codes import UNKNOWN_COUNTY, map_codes
from fenceline.operators import moments
from fenceline.operators.ordering import first_rows
from fenceline.operators.outliers import (
    count_by_fence_side,
    fit_fences,
    fit_sequential_fences,
    summarize_trimming_steps,
    within,
)
from fenceline.operators.profile import STATISTICS, count_values, describe, summarize
from fenceline.operators.scaling import fit_scaler
from fenceline.operators.sparsity import missing_by_row
from fenceline.operators.splitting import TRAIN, select_split
from fenceline.plans.extract import (
    EXTRACT_COLUMNS,
    acquire_latest_snapshot,
    read_extract,
)
from fenceline.plans.homes import OUTLIER_COLUMNS, Homes
from fenceline.session import run_concurrently
from fenceline.sources.csv import write_csv
from fenceline.sources.outputs import OutputFolder
from fenceline.sources.tables import PROPERTIES, TRANSACTIONS
from fenceline.sources.workspace import materialize, create_local_df

# The numeric columns of the extract that are screened for outliers.
SCREENED_COLUMNS = (
    "bathrooms",
    "bedrooms",
    "calculatedbathnbr",
    "calculatedfinishedsquarefeet",
    "finishedsquarefeet12",
    "fips",
    "fullbathcnt",
    "lotsize",
    "regionidcity",
    "regionidcounty",
    "regionidzip",
    "roomcnt",
    "yearbuilt",
    "structuretaxvaluedollarcnt",
    "tax_value",
    "landtaxvaluedollarcnt",
    "taxamount",
    "censustractandblock",
    "logerror",
)

# Trimming skips the categorical codes, and roomcnt, which is nearly always 0 so its fences would reject every row.
_UNTRIMMED_COLUMNS = (
    "fips",
    "regionidcity",
    "regionidcounty",
    "regionidzip",
    "roomcnt",
    "censustractandblock",
)
TRIMMED_COLUMNS = tuple(
    name for name in SCREENED_COLUMNS if name not in _UNTRIMMED_COLUMNS
)

# The home features that are scaled for modelling.
SCALED_FEATURES = (
    "bathrooms",
    "bedrooms",
    "calculatedfinishedsquarefeet",
    "lotsize",
    "yearbuilt",
    "latitude",
    "longitude",
    "tax_value",
)


def _write_summary_report(
    homes: Homes, output: OutputFolder, *extra_tasks: Callable[[], object]
) -> DataFrame:
    """Write the shape, first rows and column summary of the uncleaned homes, running ``extra_tasks`` concurrently."""
    single_family_df = homes.single_family
    density = homes.density
    output.report(
        "shape",
        {"row_count": density.row_count, "column_count": len(single_family_df.columns)},
    )

    def write_summary() -> DataFrame:
        base_exprs = [
            "column_name",
            "ordinal",
            "data_type",
            "row_count",
            "non_missing AS non_null",
        ]
        return output.write(
            "summary",
            summarize(single_family_df, density).selectExpr(*base_exprs, *STATISTICS),
        )

    summary_df, *_ = run_concurrently(
        single_family_df.sparkSession,
        write_summary,
        lambda: output.write(
            "first_rows", first_rows(single_family_df, ["transactiondate", "parcelid"])
        ),
        *extra_tasks,
    )
    return summary_df


def summarize_properties(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the single-family homes before cleaning: one row per column with its type, count and statistics.

    Writes ``summary``, ``first_rows`` and ``shape.json``.
    """
    return _write_summary_report(
        Homes.from_extract(read_extract(spark, source_dir)),
        OutputFolder(spark, output_dir),
    )


def clean_properties(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cache_dir: str | None = None,
    outlier_columns: Sequence[str] = OUTLIER_COLUMNS,
) -> DataFrame:
    """Filter to single-family homes and drop sparse columns, sparse rows and outliers (on bathrooms by default).

    Reads the cached extract, building it on a cache miss. Writes ``cleaned``, which excludes the dropped
    columns, and the outputs of :func:`summarize_properties`. The returned DataFrame keeps the schema of the
    extract, with the dropped columns set to null.
    """
    output = OutputFolder(spark, output_dir)
    homes = Homes.from_extract(
        acquire_latest_snapshot(spark, source_dir, cache_dir), outlier_columns
    )
    _write_summary_report(
        homes,
        output,
        lambda: output.write("cleaned", homes.without_dropped_columns(homes.cleaned)),
    )
    return homes.cleaned


def audit_cleaned_properties(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the cleaned homes: one row per retained column with its missing-value count and statistics.

    Writes ``missing_by_row`` and ``bedroom_counts``.
    """
    output = OutputFolder(spark, output_dir)
    homes = Homes.from_extract(read_extract(spark, source_dir))
    cleaned_df = homes.without_dropped_columns(homes.cleaned)
    summary_df, *_ = run_concurrently(
        spark,
        lambda: summarize(cleaned_df),
        lambda: output.write("missing_by_row", missing_by_row(cleaned_df)),
        lambda: output.write("bedroom_counts", count_values(cleaned_df, "bedrooms")),
    )
    return summary_df.select(
        "column_name",
        "row_count",
        "num_rows_missing",
        "percent_rows_missing",
        *STATISTICS,
    )


def split_properties(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse sale dates, add county names and split the cleaned homes 60/20/20 into train, validate and test.

    Writes ``homes``, partitioned by split, and ``malformed_dates``.
    """
    output = OutputFolder(spark, output_dir)
    homes = Homes.from_extract(read_extract(spark, source_dir))
    split_df = homes.labelled
    run_concurrently(
        spark,
        lambda: output.write(
            "homes", homes.without_dropped_columns(split_df), partition_by="split"
        ),
        lambda: output.write("malformed_dates", homes.malformed_dates),
    )
    return split_df


def write_training_set(homes: Homes, output: OutputFolder) -> None:
    """Write the trimmed training set as CSV to the ``training_set`` directory."""
    write_csv(homes.without_dropped_columns(homes.trimmed), output.path("training_set"))


def export_training_set(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add error metrics to the training set, remove error ratio outliers and export the result.

    Writes ``training_set`` as CSV, without the columns that cleaning dropped.
    """
    homes = Homes.from_extract(read_extract(spark, source_dir))
    write_training_set(homes, OutputFolder(spark, output_dir))
    return homes.trimmed


def cleaning_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows and columns left after each stage, from the raw join to the exported training set."""
    sale_counts_df = TRANSACTIONS.read(spark, source_dir).groupBy("parcelid").count()
    matched_df = sale_counts_df.join(
        PROPERTIES.read(spark, source_dir), "parcelid", "left_semi"
    )
    [(joined_count, latest_count)], homes = run_concurrently(
        spark,
        matched_df.selectExpr("coalesce(sum(count), 0)", "count(*)").collect,
        lambda: Homes.from_sources(spark, source_dir),
    )

    def count_columns(stage_df: DataFrame) -> int:
        return len(homes.density.kept) + len(
            set(stage_df.columns) - EXTRACT_COLUMNS.keys()
        )

    shapes = {
        "joined": (joined_count, len(EXTRACT_COLUMNS)),
        "latest": (latest_count, len(EXTRACT_COLUMNS)),
        "single_family": (homes.density.row_count, len(EXTRACT_COLUMNS)),
        "sparse_columns": (homes.density.row_count, count_columns(homes.dense)),
        "sparse_rows": (homes.dense.count(), count_columns(homes.dense)),
        "outliers": (homes.cleaned.count(), count_columns(homes.cleaned)),
        "dated": (homes.split.total, count_columns(homes.dated)),
        "train": (homes.split.sizes[TRAIN], count_columns(homes.dated)),
        "exported": (homes.trimmed.count(), count_columns(homes.trimmed)),
    }
    rows = [
        (stage, ordinal, *shape)
        for ordinal, (stage, shape) in enumerate(shapes.items(), start=1)
    ]
    return create_local_df(
        spark, rows, "stage string, ordinal int, row_count bigint, column_count int"
    )


def split_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the county distribution and valuation error across the train, validate and test splits."""
    homes = Homes.from_sources(spark, source_dir)
    grouped = homes.labelled.fillna({"county": UNKNOWN_COUNTY}).groupBy(
        "split", "county"
    )
    return grouped.agg(
        count("*").alias("homes"), *moments.build_moment_aggregates("logerror")
    ).select(
        "split",
        "county",
        "homes",
        (col("homes") / map_codes(col("split"), homes.split.sizes)).alias("share"),
        moments.mean().alias("mean_logerror"),
        moments.sample_std().alias("std_logerror"),
    )


def scale_property_splits(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a min-max scaler for eight home features on the training set and apply it to all three splits.

    Writes ``ranges.json``, from which the ``Scaler`` can be rebuilt for new data.
    """
    homes = Homes.from_sources(spark, source_dir, SCALED_FEATURES)
    scaler = fit_scaler(select_split(homes.labelled, TRAIN), SCALED_FEATURES)
    OutputFolder(spark, output_dir).save("ranges", scaler.ranges)
    return scaler.transform(homes.labelled).select(
        "parcelid", "split", *SCALED_FEATURES
    )


def error_ratio_before_after(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute summary statistics of the training set's error ratio before and after outlier removal."""
    homes = Homes.from_sources(spark, source_dir)
    ratio = col("inverselogerror")
    ratios_df = homes.train.select(
        ratio.alias("before"), when(homes.ratio_fences.contain(), ratio).alias("after")
    )
    return describe(ratios_df).withColumnRenamed("column_name", "stage")


def iqr_fences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute IQR fences for nineteen columns of the extract, and count the values below, inside and above them."""
    extract_df = materialize(read_extract(spark, source_dir, SCREENED_COLUMNS))
    return count_by_fence_side(extract_df, fit_fences(extract_df, SCREENED_COLUMNS))


def trim_property_outliers_in_turn(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove outliers from the extract sequentially on thirteen columns, and return a summary of each step.

    Writes the remaining rows as ``trimmed``.
    """
    extract_df = materialize(read_extract(spark, source_dir))
    fences = fit_sequential_fences(extract_df, TRIMMED_COLUMNS)
    OutputFolder(spark, output_dir).write("trimmed", extract_df.filter(within(fences)))
    return summarize_trimming_steps(extract_df, fences).withColumnRenamed(
        "step", "round_number"
    )
