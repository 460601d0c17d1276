"""Streaming jobs that process incoming transactions.

Late data is never dropped, so there is no watermark. Each micro-batch is reduced to one row per key and
upserted with its batch ID as the version, which makes replays idempotent. The property columns that a job
needs are stored in its bucketed ``parcels`` output, so no batch has to shuffle the properties table.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trunc

from fenceline.functions.codes import UNKNOWN_COUNTY, lookup_county_name
from fenceline.functions.dates import parse_iso_date
from fenceline.functions.missing import blanks_to_null, drop_missing, nan_to_null
from fenceline.functions.valuation import error_ratio
from fenceline.operators.joins import join_many_to_one
from fenceline.operators.moments import (
    MOMENT_COLUMNS,
    compute_group_moments,
    merge_moments,
)
from fenceline.operators.ordering import get_latest_per_key
from fenceline.operators.outliers import Fences, fit_fences
from fenceline.operators.significance import (
    significantly_above,
    group_t_tests_from_moments,
)
from fenceline.plans.extract import (
    EXTRACT_COLUMNS,
    RECENCY_COLUMNS,
    get_latest_transactions,
    read_parcels,
)
from fenceline.session import run_concurrently
from fenceline.sources import files
from fenceline.sources.bucketed import BucketedCopy
from fenceline.sources.outputs import OutputFolder
from fenceline.sources.tables import LAND_USE, TRANSACTIONS, to_ddl
from fenceline.sources.versioned import VERSION_COLUMN, UpsertTable, VersionedTable
from fenceline.sources.workspace import intermediate_tables
from fenceline.streaming.runner import FILES_PER_BATCH, append_batches, apply_batches

_PARCEL_FEATURES = ("regionidzip", "tax_value", LAND_USE.label)
_SNAPSHOT_COLUMNS = {
    name: EXTRACT_COLUMNS[name] for name in (*TRANSACTIONS.columns, *_PARCEL_FEATURES)
}

_ALERTS_DDL = "regionidzip bigint, n bigint, mean_logerror double, overall_mean double, t double, p double, alert boolean"

_MONTHLY_KEY_COLUMNS = {"county": "string", "month_start": "date"}
_MONTHLY_SUM_COLUMNS = {
    "transactions": "bigint",
    "errors": "bigint",
    "total": "double",
    "absolute_total": "double",
}
_MONTHLY_DDL = f"{to_ddl(_MONTHLY_KEY_COLUMNS)}, transactions bigint, missing_errors bigint, mean_logerror double, mean_abslogerror double"


def _get_bucketed_parcels(parcels_df: DataFrame, output: OutputFolder) -> BucketedCopy:
    return BucketedCopy(parcels_df, "parcelid", output.path("parcels"))


def stream_latest_snapshot(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert each sold parcel's latest transaction and main features into the ``snapshot`` table."""
    output = OutputFolder(spark, output_dir)
    features_df = read_parcels(spark, source_dir, [LAND_USE]).select(
        "parcelid", *_PARCEL_FEATURES
    )
    bucketed_parcels = _get_bucketed_parcels(blanks_to_null(features_df), output)

    def keep_latest(df: DataFrame) -> DataFrame:
        return get_latest_per_key(
            df, "parcelid", [*RECENCY_COLUMNS, VERSION_COLUMN]
        ).drop(VERSION_COLUMN)

    snapshot_table = UpsertTable(
        spark, output.path("snapshot"), to_ddl(_SNAPSHOT_COLUMNS), keep_latest
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot_table.upsert(
            bucketed_parcels.join(get_latest_transactions(batch_df)).select(
                *_SNAPSHOT_COLUMNS
            ),
            batch_id,
        )

    apply_batches(
        TRANSACTIONS.stream(spark, source_dir, files_per_batch), output, process_batch
    )
    return snapshot_table.read()


def stream_zip_error_alerts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a running t-test of each ZIP code's log error against the overall mean and flag overvalued ZIP codes.

    Moments per ZIP code are stored in ``moments``. Each batch writes a new version of ``alerts``.
    """
    output = OutputFolder(spark, output_dir)
    parcel_zips_df = drop_missing(
        read_parcels(spark, source_dir), "regionidzip"
    ).select("parcelid", "regionidzip")
    bucketed_parcels = _get_bucketed_parcels(parcel_zips_df, output)
    ddl = to_ddl({"regionidzip": "bigint", **MOMENT_COLUMNS})
    moments_table = UpsertTable(
        spark,
        output.path("moments"),
        ddl,
        lambda parts: merge_moments(parts, "regionidzip"),
    )
    alerts_table = VersionedTable(spark, output.path("alerts"), _ALERTS_DDL)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        errors_df = drop_missing(batch_df, "logerror").select("parcelid", "logerror")
        with intermediate_tables(spark) as materialize:
            joined_df = join_many_to_one(
                errors_df, materialize(bucketed_parcels.rows_for(errors_df)), "parcelid"
            )
            moments_table.upsert(
                compute_group_moments(joined_df, "logerror", ["regionidzip"]), batch_id
            )
        t_tests_df = group_t_tests_from_moments(
            moments_table.read(), "regionidzip"
        ).withColumnRenamed("mean", "mean_logerror")
        alerts_table.write(
            batch_id, t_tests_df.withColumn("alert", significantly_above())
        )

    apply_batches(
        TRANSACTIONS.stream(spark, source_dir, files_per_batch), output, process_batch
    )
    return alerts_table.read()


def _merge_monthly_sums(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*_MONTHLY_KEY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in _MONTHLY_SUM_COLUMNS)
    )


def _compute_monthly_sums(
    transactions_df: DataFrame, counties_df: DataFrame
) -> DataFrame:
    month_start = trunc(parse_iso_date(col("transactiondate")), "month")
    with_month_df = nan_to_null(transactions_df).select(
        "parcelid", "logerror", month_start.alias("month_start")
    )
    return (
        join_many_to_one(
            drop_missing(with_month_df, "month_start"), counties_df, "parcelid"
        )
        .groupBy(*_MONTHLY_KEY_COLUMNS)
        .agg(
            count("*").alias("transactions"),
            count("logerror").alias("errors"),
            F.sum("logerror").alias("total"),
            F.sum(F.abs("logerror")).alias("absolute_total"),
        )
    )


def stream_monthly_county_error(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Aggregate the transaction count, missing log error count and mean log error by county and month.

    Running totals are stored in ``sums``. Each batch writes a new version of ``monthly`` and quarantines
    rows with a missing or invalid date in ``undated``.
    """
    output = OutputFolder(spark, output_dir)
    county = lookup_county_name(col("fips"), UNKNOWN_COUNTY).alias("county")
    bucketed_parcels = _get_bucketed_parcels(
        read_parcels(spark, source_dir).select("parcelid", county), output
    )
    sums_table = UpsertTable(
        spark,
        output.path("sums"),
        to_ddl(_MONTHLY_KEY_COLUMNS | _MONTHLY_SUM_COLUMNS),
        _merge_monthly_sums,
    )
    monthly_table = VersionedTable(spark, output.path("monthly"), _MONTHLY_DDL)
    undated_table = VersionedTable(spark, output.path("undated"), TRANSACTIONS.ddl)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with intermediate_tables(spark) as materialize:
            run_concurrently(
                spark,
                lambda: sums_table.upsert(
                    _compute_monthly_sums(
                        batch_df, materialize(bucketed_parcels.rows_for(batch_df))
                    ),
                    batch_id,
                ),
                lambda: undated_table.write(
                    batch_id,
                    batch_df.filter(parse_iso_date(col("transactiondate")).isNull()),
                ),
            )
        monthly_df = sums_table.read().selectExpr(
            *_MONTHLY_KEY_COLUMNS,
            "transactions",
            "transactions - errors AS missing_errors",
            "try_divide(total, errors) AS mean_logerror",
            "try_divide(absolute_total, errors) AS mean_abslogerror",
        )
        monthly_table.write(batch_id, monthly_df)

    apply_batches(
        TRANSACTIONS.stream(spark, source_dir, files_per_batch), output, process_batch
    )
    return monthly_table.read()


def _with_error_ratio(transactions_df: DataFrame) -> DataFrame:
    ratio = error_ratio(col("logerror")).alias("inverselogerror")
    return drop_missing(transactions_df, "logerror").select(
        "parcelid", "transactiondate", "logerror", ratio
    )


def stream_error_outliers(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append incoming transactions whose error ratio is outside fixed outlier fences to the ``outliers`` table.

    The first run fits the fences on the transactions available at that time and saves them to ``fences.json``.
    """
    output = OutputFolder(spark, output_dir)

    def fit_error_fences() -> dict:
        return asdict(
            fit_fences(
                _with_error_ratio(TRANSACTIONS.read(spark, source_dir)),
                ["inverselogerror"],
            )[0]
        )

    fences = Fences(
        **files.load_or_compute_json(
            spark, output.path("fences.json"), fit_error_fences
        )
    )
    stream_df = _with_error_ratio(
        TRANSACTIONS.stream(spark, source_dir, files_per_batch)
    )
    outliers_df = stream_df.withColumns(
        {"side": fences.side(), "fence": fences.passed()}
    ).filter("side IS NOT NULL")
    return append_batches(outliers_df, output, "outliers")
