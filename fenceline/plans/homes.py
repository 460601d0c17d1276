"""Pipeline stages that turn the extract into the training set of single-family homes."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from fenceline.functions.codes import lookup_county_name
from fenceline.functions.dates import parse_iso_date
from fenceline.functions.missing import (
    empty_strings_to_null,
    nan_to_null,
    is_null_or_not_in,
)
from fenceline.functions.valuation import build_error_metrics
from fenceline.operators.outliers import Fences, fit_fences, trim_outliers
from fenceline.operators.sparsity import (
    ColumnDensity,
    compute_column_density,
    drop_sparse_rows,
    select_with_non_null_mask,
)
from fenceline.operators.splitting import TRAIN, Split, fit_split, select_split
from fenceline.plans.extract import (
    EXTRACT_COLUMNS,
    get_latest_transactions,
    read_parcels,
)
from fenceline.sources.tables import LOOKUPS, TRANSACTIONS
from fenceline.sources.workspace import materialize

# Land use label for single-family homes, and the unit counts that disqualify a parcel.
SINGLE_FAMILY = "Single Family Residential"
EXCLUDED_UNIT_COUNTS = (0, 2, 3)

# Columns used for outlier removal during cleaning, applied in order.
OUTLIER_COLUMNS = ("bathrooms",)

# Sales on or after this date are outside the year being analyzed.
CUTOFF_DATE = date(2018, 1, 1)

# Columns required by the pipeline stages themselves.
_STAGE_COLUMNS = ("parcelid", "fips", "logerror", "transactiondate")


def is_single_family() -> Column:
    """Return a predicate for single-family homes among decoded parcels. Null unit and bedroom counts are allowed."""
    return (
        (col("propertylandusedesc") == SINGLE_FAMILY)
        & is_null_or_not_in(col("unitcnt"), EXCLUDED_UNIT_COUNTS)
        & is_null_or_not_in(col("bedrooms"), [0])
    )


class Homes:
    """The single-family homes in the extract, with one property per pipeline stage.

    The homes are materialized once, with a bitmask of each row's non-null columns. Every later stage filters that
    table using parameters, such as outlier fences and split points, that are fitted lazily on first access.
    """

    def __init__(
        self, masked_df: DataFrame, outlier_columns: Sequence[str] = OUTLIER_COLUMNS
    ):
        self._stored = materialize(masked_df)
        self._columns = [name for name in EXTRACT_COLUMNS if name in masked_df.columns]
        self._outlier_columns = outlier_columns

    @classmethod
    def from_extract(
        cls, extract: DataFrame, outlier_columns: Sequence[str] = OUTLIER_COLUMNS
    ) -> "Homes":
        return cls(
            select_with_non_null_mask(
                extract.filter(is_single_family()), extract.columns
            ),
            outlier_columns,
        )

    @classmethod
    def from_sources(
        cls, spark: SparkSession, source_dir: str, columns: Iterable[str] = ()
    ) -> "Homes":
        """Load from the source tables, selecting only ``columns`` and those the stages require.

        Sparse rows are still identified using all extract columns, but each pruned column passes through the
        join as a single bit in the non-null mask.
        """
        required_columns = {*columns, *_STAGE_COLUMNS, *OUTLIER_COLUMNS}
        parcels = empty_strings_to_null(
            read_parcels(spark, source_dir, LOOKUPS).filter(is_single_family())
        )
        masked_df = nan_to_null(
            select_with_non_null_mask(
                parcels, [name for name in parcels.columns if name in required_columns]
            )
        )
        # Force a sort-merge join: both sides grow with the data, and Spark underestimates the size of a few
        # dense columns selected from the wide, sparse properties table.
        return cls(
            masked_df.hint("merge").join(
                get_latest_transactions(TRANSACTIONS.read(spark, source_dir)),
                "parcelid",
            )
        )

    @property
    def single_family(self) -> DataFrame:
        """Single-family homes before any cleaning."""
        return self._stored.selectExpr(*self._columns)

    @cached_property
    def density(self) -> ColumnDensity:
        """Non-null counts for each extract column, and the columns dense enough to keep."""
        return compute_column_density(self._stored, list(EXTRACT_COLUMNS))

    @cached_property
    def dense(self) -> DataFrame:
        """Homes with enough non-null values in the kept columns. Dropped columns stay in the schema as all nulls."""
        kept_columns = self.density.kept
        return drop_sparse_rows(self._stored, kept_columns).selectExpr(
            *(
                (
                    name
                    if name in kept_columns
                    else f"{EXTRACT_COLUMNS[name]}(NULL) AS {name}"
                )
                for name in self._columns
            )
        )

    @cached_property
    def cleaned(self) -> DataFrame:
        """The ``dense`` stage with outliers removed."""
        return trim_outliers(self.dense, self._outlier_columns)

    @property
    def malformed_dates(self) -> DataFrame:
        """Cleaned homes whose latest transaction date is non-null but cannot be parsed as a valid date."""
        raw_date = col("transactiondate")
        return self.cleaned.filter(
            raw_date.isNotNull() & parse_iso_date(raw_date).isNull()
        ).select("parcelid", raw_date)

    @cached_property
    def dated(self) -> DataFrame:
        """Cleaned homes last sold on a valid date before the cutoff, with the parsed date and county name."""
        derived_columns = {
            "transactiondate": parse_iso_date(col("transactiondate")),
            "county": lookup_county_name(col("fips")),
        }
        return self.cleaned.withColumns(derived_columns).filter(
            col("transactiondate") < CUTOFF_DATE
        )

    @cached_property
    def split(self) -> Split:
        """The train/validate/test split fitted on the ``dated`` stage."""
        return fit_split(self.dated, "parcelid")

    @cached_property
    def labelled(self) -> DataFrame:
        """The ``dated`` stage with each row's split label."""
        return self.split.transform(self.dated)

    @cached_property
    def train(self) -> DataFrame:
        """The training set with absolute error and error ratio, materialized because it is scanned repeatedly."""
        return materialize(
            select_split(self.labelled, TRAIN).withColumns(
                build_error_metrics(col("logerror"))
            )
        )

    @cached_property
    def ratio_fences(self) -> Fences:
        """Outlier fences for the error ratio, fitted on the training set."""
        return fit_fences(self.train, ["inverselogerror"])[0]

    @property
    def trimmed(self) -> DataFrame:
        """Training rows whose error ratio is non-null and within the outlier fences."""
        return self.train.filter(self.ratio_fences.contain())

    @property
    def zipped(self) -> DataFrame:
        """Trimmed training rows with a non-null ZIP code."""
        return self.trimmed.filter("regionidzip IS NOT NULL")

    def without_dropped_columns(self, stage_df: DataFrame) -> DataFrame:
        """Prepare a stage for output by removing the columns that were too sparse to keep."""
        return stage_df.drop(*EXTRACT_COLUMNS.keys() - self.density.kept)
