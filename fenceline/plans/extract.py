"""Build the property extract: one row per sold parcel, with its lookup labels and latest transaction."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fenceline.functions.missing import blanks_to_null
from fenceline.operators.joins import join_lookups
from fenceline.operators.ordering import first_rows, get_latest_per_key
from fenceline.sources import files
from fenceline.sources.csv import CacheResult, load_cached_csv
from fenceline.sources.database import Database
from fenceline.sources.tables import LOOKUPS, PROPERTIES, TRANSACTIONS, Lookup, to_ddl
from fenceline.sources.workspace import make_scratch_folder

# Name under which the source database for the property tables is configured.
PROPERTY_DATABASE = "properties"

# Maps columns of the properties table to their shorter names in the extract.
COLUMN_ALIASES = {
    "bathroomcnt": "bathrooms",
    "bedroomcnt": "bedrooms",
    "garagetotalsqft": "garagesqft",
    "lotsizesquarefeet": "lotsize",
    "taxvaluedollarcnt": "tax_value",
}

# Transactions are ordered by their date string, with log error as the tiebreaker.
RECENCY_COLUMNS = ("transactiondate", "logerror")

LABEL_COLUMNS = tuple(lookup.label for lookup in LOOKUPS)
NON_LOOKUP_COLUMNS = tuple(
    name for name in PROPERTIES.columns if all(name != lookup.key for lookup in LOOKUPS)
)
EXTRACT_COLUMNS = {
    **{
        COLUMN_ALIASES.get(name, name): PROPERTIES.columns[name]
        for name in NON_LOOKUP_COLUMNS
    },
    **TRANSACTIONS.columns,
    **dict.fromkeys(LABEL_COLUMNS, "string"),
}


def read_parcels(
    spark: SparkSession, source_dir: str, lookups: Sequence[Lookup] = ()
) -> DataFrame:
    """Read the properties table with the extract's column names, replacing the IDs of ``lookups`` with labels."""
    parcels = PROPERTIES.read(spark, source_dir).withColumnsRenamed(COLUMN_ALIASES)
    lookup_tables = {lookup.key: lookup.read(spark, source_dir) for lookup in lookups}
    return join_lookups(parcels, lookup_tables).drop(*lookup_tables)


def get_latest_transactions(transactions: DataFrame) -> DataFrame:
    """Return the latest transaction for each parcel. NaN and empty strings become null, which ranks lowest."""
    return get_latest_per_key(
        blanks_to_null(transactions).filter("parcelid IS NOT NULL"),
        "parcelid",
        RECENCY_COLUMNS,
    )


def build_extract(parcels: DataFrame, transactions: DataFrame) -> DataFrame:
    """Join parcels to their latest transactions.

    Deduplicating the transactions first makes the join one-to-one, however many a single parcel has.
    """
    joined_df = blanks_to_null(parcels).join(
        get_latest_transactions(transactions), "parcelid"
    )
    available_columns = set(joined_df.columns)
    return joined_df.selectExpr(
        *(name for name in EXTRACT_COLUMNS if name in available_columns)
    )


def read_extract(
    spark: SparkSession,
    source_dir: str,
    columns: Sequence[str] = tuple(EXTRACT_COLUMNS),
) -> DataFrame:
    """Read extract columns directly from the source tables, joining only the lookups whose labels are requested."""
    parcels = read_parcels(
        spark, source_dir, [lookup for lookup in LOOKUPS if lookup.label in columns]
    )
    projected_df = parcels.select(
        *(name for name in parcels.columns if name == "parcelid" or name in columns)
    )
    # Force a sort-merge join: both sides grow with the data, and Spark underestimates the size of a few
    # dense columns selected from the wide, sparse properties table.
    return build_extract(
        projected_df.hint("merge"), TRANSACTIONS.read(spark, source_dir)
    ).select(*columns)


def load_cached_extract(
    spark: SparkSession,
    cache_dir: str | None,
    build: Callable[[], DataFrame],
    refresh: bool = False,
) -> CacheResult:
    """Load or build the CSV cache ``extract`` in ``cache_dir``, which defaults to a new scratch folder.

    The files are gzipped because each uncompressed version would be several times the size of the source tables.
    """
    cache_path = files.join_path(
        cache_dir or make_scratch_folder(spark, "cache"), "extract"
    )
    return load_cached_csv(
        spark, cache_path, to_ddl(EXTRACT_COLUMNS), build, refresh, compress=True
    )


def acquire_latest_snapshot(
    spark: SparkSession,
    source_dir: str,
    cache_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Build the extract and cache it as CSV, so later runs do not need the source tables.

    The cache is rebuilt if it is incomplete or ``refresh`` is set.
    """
    return load_cached_extract(
        spark, cache_dir, lambda: read_extract(spark, source_dir), refresh
    ).rows


def first_snapshot_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first three rows of the extract, ordered by transaction date."""
    columns = [
        "parcelid",
        "transactiondate",
        "logerror",
        "bathrooms",
        "bedrooms",
        "tax_value",
    ]
    return first_rows(
        read_extract(spark, source_dir, columns), ["transactiondate", "parcelid"]
    )


def decode_property_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve the seven type IDs to their labels for every parcel, sold or not."""
    return read_parcels(spark, source_dir, LOOKUPS).select("parcelid", *LABEL_COLUMNS)


def transaction_history_query() -> str:
    """Return standard SQL that selects the extract columns for every transaction with a matching parcel."""
    source_columns = {
        **{name: f"sale.{name}" for name in TRANSACTIONS.columns},
        **{
            COLUMN_ALIASES.get(name, name): f"parcel.{name}"
            for name in NON_LOOKUP_COLUMNS
        },
        **{lookup.label: f"{lookup.name}.{lookup.label}" for lookup in LOOKUPS},
    }
    return " ".join(
        [
            "SELECT "
            + ", ".join(
                f"{source_columns[name]} AS {name}" for name in EXTRACT_COLUMNS
            ),
            f"FROM {PROPERTIES.name} parcel JOIN {TRANSACTIONS.name} sale ON sale.parcelid = parcel.parcelid",
            *(
                f"LEFT JOIN {lookup.name} ON {lookup.name}.{lookup.key} = parcel.{lookup.key}"
                for lookup in LOOKUPS
            ),
        ]
    )


def query_transaction_history(
    spark: SparkSession, database: Database | None = None
) -> DataFrame:
    """Push the nine-table join down to the source database and read the result in parallel.

    The read is range-partitioned by ``parcelid``, then by ``logerror`` to split skewed parcels with many transactions.
    """
    database = database or Database.from_settings(spark, PROPERTY_DATABASE)
    return database.read_query(
        spark, transaction_history_query(), ["parcelid", "logerror"], TRANSACTIONS.name
    )


def acquire_snapshot_from_database(
    spark: SparkSession, cache_dir: str | None = None, refresh: bool = False
) -> DataFrame:
    """Like :func:`acquire_latest_snapshot`, but read from the configured source database."""

    def build() -> DataFrame:
        return get_latest_transactions(query_transaction_history(spark))

    return load_cached_extract(spark, cache_dir, build, refresh).rows
