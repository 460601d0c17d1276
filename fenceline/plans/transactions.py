"""Jobs on the full transaction history, without deduplication. The data may be heavily skewed toward one parcel."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, try_divide

from fenceline.functions.codes import extract_census_tract, lookup_county_name
from fenceline.functions.dates import parse_iso_date
from fenceline.functions.missing import blanks_to_null, drop_missing, nan_to_null
from fenceline.functions.valuation import build_error_metrics
from fenceline.operators.charts import compute_histograms
from fenceline.operators.correlation import spearman
from fenceline.operators.joins import join_many_to_one
from fenceline.operators.ordering import with_global_row_number
from fenceline.operators.outliers import fit_approx_fences
from fenceline.operators.quantiles import compute_exact_distributions
from fenceline.operators.significance import t_test
from fenceline.operators.sketches import sketch_group_quartiles
from fenceline.plans.extract import read_parcels
from fenceline.plans.homes import CUTOFF_DATE
from fenceline.sources.tables import TRANSACTIONS
from fenceline.sources.workspace import checkpoint, create_local_df


def transaction_error_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse each transaction's date (null if malformed) and derive its absolute error and error ratio."""
    sales_df = nan_to_null(TRANSACTIONS.read(spark, source_dir))
    parsed_df = sales_df.withColumn("sale_date", parse_iso_date(col("transactiondate")))
    before_cutoff = coalesce(col("sale_date") < CUTOFF_DATE, lit(False)).alias(
        "before_cutoff"
    )
    flagged_df = parsed_df.select(
        "parcelid", "transactiondate", "sale_date", before_cutoff, "logerror"
    )
    return flagged_df.withColumns(build_error_metrics(col("logerror")))


def transactions_in_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each transaction to its parcel, sort by the raw date string and add a global row number."""
    parcels_df = nan_to_null(
        read_parcels(spark, source_dir).select(
            "parcelid", "fips", "regionidzip", "tax_value"
        )
    )
    history_df = join_many_to_one(
        nan_to_null(TRANSACTIONS.read(spark, source_dir)), parcels_df, "parcelid"
    )
    sort_columns = ["transactiondate", "parcelid", "logerror"]
    return with_global_row_number(
        history_df.select(*sort_columns, "fips", "regionidzip", "tax_value"),
        sort_columns,
    )


def repeat_parcel_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each parcel with multiple transactions, report what deduplicating to the latest one discards.

    Multiple rows on the latest date mean that a tie-breaker determined which error was kept.
    """
    sales_df = blanks_to_null(TRANSACTIONS.read(spark, source_dir)).filter(
        "parcelid IS NOT NULL"
    )
    # Each level is partially aggregated before its shuffle, so no task receives all rows of a skewed parcel.
    row_counts_df = sales_df.groupBy("parcelid", "transactiondate", "logerror").count()
    daily_stats_df = row_counts_df.groupBy("parcelid", "transactiondate").agg(
        F.sum("count").alias("rows"),
        count("*").alias("different"),
        F.max("logerror").alias("logerror"),
    )
    parcel_stats_df = daily_stats_df.groupBy("parcelid").agg(
        F.sum("rows").alias("transactions"),
        F.sum("different").alias("distinct_transactions"),
        F.max(struct("transactiondate", "rows", "logerror")).alias("latest"),
    )
    return parcel_stats_df.filter("transactions > 1").selectExpr(
        "parcelid",
        "transactions",
        "distinct_transactions",
        "latest.transactiondate AS latest_date",
        "latest.rows AS rows_on_latest_date",
        "latest.logerror AS kept_logerror",
    )


def mean_error_by_zip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the transaction count and mean error per county and zip, along with the overall mean."""
    sales_df = nan_to_null(TRANSACTIONS.read(spark, source_dir))
    parcel_stats_df = sales_df.groupBy("parcelid").agg(
        count("*").alias("transactions"),
        count("logerror").alias("n"),
        F.sum("logerror").alias("total"),
    )
    parcels_df = drop_missing(read_parcels(spark, source_dir), "fips", "regionidzip")
    zip_stats_df = checkpoint(
        parcel_stats_df.join(parcels_df, "parcelid")
        .groupBy("fips", "regionidzip")
        .agg(
            F.sum("transactions").alias("transactions"),
            count("*").alias("parcels"),
            F.sum("n").alias("n"),
            F.sum("total").alias("total"),
        )
    )
    overall_mean = zip_stats_df.select(try_divide(F.sum("total"), F.sum("n"))).scalar()
    return zip_stats_df.withColumns(
        {"mean_logerror": try_divide("total", "n"), "overall_mean": overall_mean}
    ).drop("total")


def exact_error_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the exact percentiles, 0 to 100, of the error and the absolute error."""
    errors_df = TRANSACTIONS.read(spark, source_dir).select(
        "logerror", F.abs("logerror").alias("abslogerror")
    )
    percentiles = range(101)
    signed_dist, abs_dist = compute_exact_distributions(
        errors_df, errors_df.columns, [p / 100 for p in percentiles]
    ).values()
    rows = [
        (p, signed_dist.n, signed_dist.quantiles[p], abs_dist.quantiles[p])
        for p in percentiles
    ]
    return create_local_df(
        spark, rows, "percentage int, n bigint, logerror double, abslogerror double"
    )


def error_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a ten-bin histogram of the error across all transactions."""
    return compute_histograms(TRANSACTIONS.read(spark, source_dir), ["logerror"]).drop(
        "column_name"
    )


def ttest_error_bias(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test for valuation bias with a one-sample t-test of all transactions' mean error against zero."""
    return t_test(TRANSACTIONS.read(spark, source_dir), "logerror")


def approx_outlier_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag each transaction with a non-missing error as kept or an outlier, using fences from approximate quartiles."""
    sales_df = drop_missing(TRANSACTIONS.read(spark, source_dir), "logerror")
    [fences] = fit_approx_fences(sales_df, ["logerror"])
    quartiles = {
        "q1": lit(fences.q1).cast("double"),
        "q3": lit(fences.q3).cast("double"),
    }
    return sales_df.withColumns({**quartiles, "kept": fences.contain()})


def _load_errors_with_features(
    spark: SparkSession, source_dir: str, features: dict[str, Column]
) -> DataFrame:
    """Join transaction errors to the given parcel features, dropping rows with a missing error or feature."""
    errors_df = drop_missing(TRANSACTIONS.read(spark, source_dir), "logerror").select(
        "parcelid", "logerror"
    )
    parcels_df = (
        read_parcels(spark, source_dir)
        .withColumns(features)
        .select("parcelid", *features)
    )
    return join_many_to_one(
        errors_df, drop_missing(parcels_df, *features), "parcelid"
    ).drop("parcelid")


def spearman_by_county(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test the Spearman correlation between error and assessed value per county, using all transactions."""
    errors_df = _load_errors_with_features(
        spark,
        source_dir,
        {"county": lookup_county_name(col("fips")), "tax_value": col("tax_value")},
    )
    return spearman(errors_df, "logerror", "tax_value", by="county")


def approx_tract_error_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the error quartiles per census tract, with a rank error of at most 1%."""
    errors_df = _load_errors_with_features(
        spark, source_dir, {"tract": extract_census_tract(col("censustractandblock"))}
    )
    return sketch_group_quartiles(errors_df, "logerror", "tract")
