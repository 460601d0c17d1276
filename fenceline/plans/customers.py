"""Jobs that load, profile, trim and preprocess the customer table."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from fenceline.operators.encoding import OneHotEncoding, fit_one_hot_encoding
from fenceline.operators.ordering import first_rows
from fenceline.operators.outliers import (
    Fences,
    fit_fences,
    fit_sequential_fences,
    find_sequential_outliers,
    within,
)
from fenceline.operators.profile import STATISTICS, summarize
from fenceline.operators.reshape import melt
from fenceline.operators.scaling import Scaler, fit_scaler
from fenceline.operators.sparsity import missing_by_row
from fenceline.operators.splitting import TRAIN, Split, fit_split, select_split
from fenceline.session import run_concurrently
from fenceline.sources.csv import read_csv
from fenceline.sources.database import Database
from fenceline.sources.outputs import OutputFolder
from fenceline.sources.tables import CUSTOMERS

# The name of the customer database in the settings, and the table to read from it.
CUSTOMER_DATABASE = "customers"
CUSTOMER_TABLE = "customers"

CUSTOMER_KEY = "customer_id"
MEASURES = ("age", "annual_income", "spending_score")

# The name of the output that stores the fitted preprocessing parameters.
PREPARATION = "preparation"


def query_customers(spark: SparkSession, database: Database | None = None) -> DataFrame:
    """Read the full customer table, partitioned by key range. Defaults to the database in the settings."""
    database = database or Database.from_settings(spark, CUSTOMER_DATABASE)
    return database.read_table(spark, CUSTOMER_TABLE, CUSTOMER_KEY)


def read_customer_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read customer CSV files with schema inference, placing the key column first.

    Where inference is unreliable, such as for an empty column or a gender column whose values all look
    numeric, the column falls back to its type in the customer table.
    """
    customers_df = read_csv(spark, input_dir, key=CUSTOMER_KEY, empty_type="bigint")
    return customers_df.withColumn("gender", col("gender").cast("string"))


def summarize_customers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the customers: one row per non-key column with its type, missing-value count and statistics.

    Writes ``first_rows`` and ``missing_by_row``.
    """
    output = OutputFolder(spark, output_dir)
    customers_df = CUSTOMERS.read(spark, source_dir)
    summary_df, *_ = run_concurrently(
        spark,
        lambda: summarize(customers_df.drop(CUSTOMER_KEY)),
        lambda: output.write("first_rows", first_rows(customers_df, [CUSTOMER_KEY])),
        lambda: output.write(
            "missing_by_row", missing_by_row(customers_df.drop(CUSTOMER_KEY))
        ),
    )
    count_columns = ["row_count", "num_rows_missing", "percent_rows_missing"]
    return summary_df.select(
        "column_name", "ordinal", "data_type", *count_columns, *STATISTICS
    )


def customer_outlier_rows(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the outliers found by trimming sequentially on age, income and spending score.

    Writes the customers that pass all three steps as ``trimmed``.
    """
    customers_df = CUSTOMERS.read(spark, source_dir)
    fences = fit_sequential_fences(customers_df, MEASURES)
    OutputFolder(spark, output_dir).write(
        "trimmed", customers_df.filter(within(fences))
    )
    return find_sequential_outliers(customers_df, fences, CUSTOMER_KEY)


def trim_customer_outliers_at_once(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove outliers using inclusive fences all fitted on the full table, so column order has no effect."""
    customers_df = CUSTOMERS.read(spark, source_dir)
    return customers_df.filter(
        within(fit_fences(customers_df, MEASURES), inclusive=True)
    )


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing parameters for transforming a customer table into model input.

    A one-hot indicator either spans 0 to 1 or is constant, so min-max scaling only subtracts its training minimum.
    The minimum is 1 for ``sole_gender``, the gender shared by all training customers (if any), and 0 otherwise.
    """

    fences: list[Fences]
    genders: OneHotEncoding
    split: Split
    scaler: Scaler
    sole_gender: str | None

    @classmethod
    def from_json(cls, data: dict[str, Any]) -> "Preparation":
        return cls(
            [Fences(**params) for params in data["fences"]],
            OneHotEncoding(**data["genders"]),
            Split(**data["split"]),
            Scaler(**data["scaler"]),
            data["sole_gender"],
        )

    def select(self, customers_df: DataFrame) -> DataFrame:
        """Filter to the customers inside the fences and assign each to a split."""
        return self.split.transform(customers_df.filter(within(self.fences)))

    def columns(self, customers_df: DataFrame) -> DataFrame:
        """Return the features in wide format, with one scaled column per feature."""
        indicator_values = [
            (-1.0, 0.0) if gender == self.sole_gender else (0.0, 1.0)
            for gender in self.genders.column_names
        ]
        indicator_values = (
            indicator_values
            if self.split.sizes[TRAIN]
            else [None] * len(indicator_values)
        )
        return self.genders.transform(
            self.scaler.transform(customers_df), indicator_values
        )

    def cells(self, customers_df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
        """Return one row per customer and ``feature`` (long format), with ``id_columns`` and the ``scaled`` value."""
        value_columns = {name: name for name in MEASURES}
        measures_df = melt(
            self.scaler.transform(customers_df),
            id_columns,
            value_columns,
            "feature",
            "scaled",
            "double",
        )
        train_min = (
            col("category").eqNullSafe(self.sole_gender)
            if self.split.sizes[TRAIN]
            else lit(None)
        )
        feature = concat(lit("gender="), "category")
        scaled = col("indicator") - train_min.cast("double")
        return measures_df.union(
            self.genders.stack(customers_df).select(*id_columns, feature, scaled)
        )


def fit_preparation(customers_df: DataFrame) -> Preparation:
    """Fit fences on all customers, the gender encoding and split on the inliers, and the scaler on the training set."""
    spark = customers_df.sparkSession
    fences = fit_sequential_fences(customers_df, MEASURES)
    trimmed_df = customers_df.filter(within(fences))
    gender_encoding, split = run_concurrently(
        spark,
        lambda: fit_one_hot_encoding(trimmed_df, "gender"),
        lambda: fit_split(trimmed_df, CUSTOMER_KEY),
    )
    train_df = select_split(split.transform(trimmed_df), TRAIN)
    sole_gender_df = train_df.selectExpr(
        "if(count(gender) = count(*) AND min(gender) = max(gender), min(gender), NULL)"
    )
    scaler, [[sole_gender]] = run_concurrently(
        spark, lambda: fit_scaler(train_df, MEASURES), sole_gender_df.collect
    )
    return Preparation(fences, gender_encoding, split, scaler, sole_gender)


def prepare_customers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove outliers, one-hot encode gender, split 60/20/20 and min-max scale using the training set's ranges.

    Returns one row per customer and feature. Writes ``customers``, with a column per feature and partitioned
    by split, ``preparation.json`` with the fitted parameters, and ``row_counts.json``.
    """
    output = OutputFolder(spark, output_dir)
    customers_df = CUSTOMERS.read(spark, source_dir)
    preparation, input_count = run_concurrently(
        spark, lambda: fit_preparation(customers_df), customers_df.count
    )
    split_df = preparation.select(customers_df)
    output.write("customers", preparation.columns(split_df), partition_by="split")
    output.save(PREPARATION, asdict(preparation))
    output.report(
        "row_counts",
        {"with_outliers": input_count, "without_outliers": preparation.split.total},
    )
    return preparation.cells(split_df, [CUSTOMER_KEY, "split"]).select(
        CUSTOMER_KEY, "feature", "split", "scaled"
    )
