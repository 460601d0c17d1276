"""Jobs that profile, prune, encode and export the full properties table, including unsold parcels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, desc, lit

from fenceline.functions.codes import (
    census_code,
    extract_census_tract,
    lookup_county_name,
)
from fenceline.functions.columns import get_numeric_columns
from fenceline.functions.missing import nan_to_null
from fenceline.operators import sparsity
from fenceline.operators.correlation import compute_correlation_matrix
from fenceline.operators.encoding import fit_one_hot_encoding
from fenceline.operators.ordering import with_group_row_number
from fenceline.operators.outliers import find_group_outliers
from fenceline.operators.profile import count_values, describe
from fenceline.operators.reshape import union_with_labels
from fenceline.operators.sketches import (
    sketch_distinct_counts,
    sketch_frequent_values,
    sketch_quartiles,
)
from fenceline.operators.splitting import HOLDOUT, SEED, split_rows
from fenceline.plans.extract import read_parcels
from fenceline.plans.homes import SINGLE_FAMILY
from fenceline.sources.csv import read_written_csv, write_csv
from fenceline.sources.outputs import OutputFolder
from fenceline.sources.tables import HEATING, LAND_USE, PROPERTIES
from fenceline.sources.workspace import checkpoint, create_local_df


def describe_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of every numeric column."""
    properties = PROPERTIES.read(spark, source_dir)
    return describe(properties, get_numeric_columns(properties, exclude=["parcelid"]))


def approx_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the numeric columns in one pass, using approximate quartiles with at most 0.1% rank error."""
    properties = PROPERTIES.read(spark, source_dir)
    return sketch_quartiles(
        properties, get_numeric_columns(properties, exclude=["parcelid"])
    )


def approx_distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the cardinality of every column, to distinguish categorical from continuous columns."""
    return sketch_distinct_counts(PROPERTIES.read(spark, source_dir))


def approx_frequent_zoning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the zoning codes shared by at least 1% of parcels, in a column with a long tail of rare values."""
    return sketch_frequent_values(
        PROPERTIES.read(spark, source_dir), "propertyzoningdesc"
    )


def correlation_triangle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the lower triangle of the numeric columns' Pearson correlation matrix, for a heatmap."""
    properties = PROPERTIES.read(spark, source_dir)
    correlations = compute_correlation_matrix(
        properties,
        get_numeric_columns(properties, exclude=["parcelid"]),
        lower_triangle=True,
    )
    return correlations.withColumnsRenamed(
        {"column_a": "row_column", "column_b": "col_column"}
    )


def value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank bedroom counts and land uses by frequency, breaking ties by ascending value."""
    parcels = read_parcels(spark, source_dir, [LAND_USE])
    value_columns = {"bedrooms": "number_value", LAND_USE.label: "text_value"}
    counts = {
        name: count_values(parcels, name).withColumnRenamed(name, value_col)
        for name, value_col in value_columns.items()
    }
    ranked_df = with_group_row_number(
        union_with_labels("column_name", counts),
        "column_name",
        [desc("n"), *value_columns.values()],
    )
    return ranked_df.select(
        "column_name", col("place").cast("int"), *value_columns.values(), "n"
    )


def distinct_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the distinct ZIP codes and census tracts, with the exact distinct count for each ``area_kind``."""
    area_codes = PROPERTIES.read(spark, source_dir).select(
        col("regionidzip").cast("string").alias("zip"),
        extract_census_tract(col("censustractandblock")).alias("tract"),
    )
    areas = checkpoint(
        area_codes.unpivot([], area_codes.columns, "area_kind", "area")
        .filter("area IS NOT NULL")
        .distinct()
    )
    counts_by_kind = areas.groupBy("area_kind").agg(count("*").alias("distinct_count"))
    return areas.join(broadcast(counts_by_kind), "area_kind")


def parcel_county_and_tract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the county name and six-digit census tract of every parcel."""
    tract_and_block = col("censustractandblock")
    return PROPERTIES.read(spark, source_dir).select(
        "parcelid",
        lookup_county_name(col("fips")).alias("county"),
        census_code(tract_and_block).alias("census_code"),
        extract_census_tract(tract_and_block).alias("tract"),
        extract_census_tract(tract_and_block).cast("int").alias("tract_number"),
    )


def single_unit_homes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select the single-family parcels with a non-null unit count of at most one."""
    parcels = read_parcels(spark, source_dir, [LAND_USE])
    homes = parcels.filter(
        (col(LAND_USE.label) == SINGLE_FAMILY) & (col("unitcnt") <= 1)
    )
    return nan_to_null(
        homes.select("parcelid", "unitcnt", "bedrooms", "bathrooms", "tax_value")
    )


def nulls_by_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the missing values in each column."""
    return sparsity.count_missing_by_column(PROPERTIES.read(spark, source_dir))


def nulls_by_row(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count parcels grouped by their number of missing values."""
    return sparsity.missing_by_row(PROPERTIES.read(spark, source_dir))


def missing_cells_per_parcel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number and names of the columns with missing values for each parcel."""
    return sparsity.list_missing_columns_by_row(
        PROPERTIES.read(spark, source_dir), "parcelid"
    )


def sparse_column_report(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report which columns are at least 50% populated. Writes a table with only those columns to ``dense_columns``."""
    properties = PROPERTIES.read(spark, source_dir)
    density = sparsity.compute_column_density(properties)
    OutputFolder(spark, output_dir).write(
        "dense_columns", properties.select(*density.kept)
    )
    rows = [
        (name, non_null_count, density.needed, name in density.kept)
        for name, non_null_count in density.filled.items()
    ]
    return create_local_df(
        spark, rows, "column_name string, filled bigint, needed bigint, kept boolean"
    )


def handle_missing_values(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop sparse columns, then sparse rows, and return the non-null count for each remaining parcel.

    Writes the remaining table to ``pruned``.
    """
    pruned_df = OutputFolder(spark, output_dir).write(
        "pruned", sparsity.drop_sparse(PROPERTIES.read(spark, source_dir))
    )
    non_null_counts = sparsity.with_non_null_count(pruned_df, "filled")
    return non_null_counts.select(
        "parcelid", "filled", lit(len(pruned_df.columns)).alias("kept_columns")
    )


def value_outliers_within_zip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the parcels whose assessed value is outside the outlier fences for their ZIP code."""
    parcels = read_parcels(spark, source_dir).select(
        "parcelid", "regionidzip", "tax_value"
    )
    return find_group_outliers(parcels, "tax_value", "regionidzip")


def split_holdout(spark: SparkSession, source_dir: str, seed: int = SEED) -> DataFrame:
    """Randomly hold out 20% of the parcels. The split has an exact size and is deterministic for a given seed."""
    return split_rows(
        PROPERTIES.read(spark, source_dir).select("parcelid"), "parcelid", HOLDOUT, seed
    )


def dummy_encode_heating(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the heating system, dropping the first category, and return one row per parcel and category.

    Writes the wide format, with one column per indicator, to ``heating_indicators``.
    """
    heating_df = read_parcels(spark, source_dir, [HEATING]).select(
        "parcelid", HEATING.label
    )
    encoder = fit_one_hot_encoding(heating_df, HEATING.label)
    OutputFolder(spark, output_dir).write(
        "heating_indicators", encoder.transform(heating_df)
    )
    return encoder.stack(heating_df).drop("position")


def csv_round_trip(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the properties table to the CSV folder ``roll``, overwriting any previous export, and read it back."""
    csv_path = OutputFolder(spark, output_dir).path("roll")
    write_csv(PROPERTIES.read(spark, source_dir), csv_path)
    return read_written_csv(spark, csv_path, PROPERTIES.ddl)
