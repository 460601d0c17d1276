"""Jobs that profile and validate the source tables before downstream jobs use them."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, when

from fenceline.functions.codes import lookup_county_name
from fenceline.functions.dates import parse_iso_date
from fenceline.functions.missing import nan_to_null
from fenceline.operators.joins import join_lookups
from fenceline.operators.profile import get_column_info
from fenceline.operators.reshape import union_with_labels
from fenceline.plans.homes import CUTOFF_DATE
from fenceline.session import run_concurrently
from fenceline.sources.tables import (
    CUSTOMERS,
    FLOWERS,
    LOOKUPS,
    PROPERTIES,
    TRANSACTIONS,
    load_table,
)

# Surrogate keys that only identify rows and are not part of a table's data.
ROW_ID_COLUMNS = ("customer_id", "flower_id")


def named_table_info(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the four main tables by name and report their shape, column types and non-missing counts."""
    table_names = [
        table.name for table in (PROPERTIES, TRANSACTIONS, CUSTOMERS, FLOWERS)
    ]
    dfs_by_name = {
        name: load_table(spark, source_dir, name).drop(*ROW_ID_COLUMNS)
        for name in table_names
    }
    return union_with_labels(
        "table_name", {name: get_column_info(df) for name, df in dfs_by_name.items()}
    )


def _count_transaction_defects(transactions_df: DataFrame) -> DataFrame:
    """Count the transactions (``sales``) and the occurrences of each defect per parcel ID, including the null ID."""
    raw_date = col("transactiondate")
    defect_conditions = {
        "null_parcel": col("parcelid").isNull(),
        "missing_logerror": col("logerror").isNull(),
        "null_date": raw_date.isNull(),
        "malformed_date": raw_date.isNotNull() & col("day").isNull(),
        "after_cutoff": col("day") >= CUTOFF_DATE,
    }
    row_counts_df = (
        nan_to_null(transactions_df)
        .groupBy(*transactions_df.columns)
        .count()
        .withColumn("day", parse_iso_date(raw_date))
    )
    return row_counts_df.groupBy("parcelid").agg(
        F.sum("count").alias("sales"),
        F.sum(col("count") - 1).alias("repeated_row"),
        *(
            F.sum(when(condition, col("count"))).alias(name)
            for name, condition in defect_conditions.items()
        ),
    )


def _flag_parcel_defects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per parcel, with a 0/1 flag for each defect and a ``parcels`` count of 1."""
    lookups_by_key = {
        lookup.key: lookup.read(spark, source_dir).select(
            lookup.key, lit(True).alias(lookup.label)
        )
        for lookup in LOOKUPS
    }
    return join_lookups(
        PROPERTIES.read(spark, source_dir).select("parcelid", "fips", *lookups_by_key),
        lookups_by_key,
    ).select(
        "parcelid",
        lit(1).alias("parcels"),
        lookup_county_name(col("fips")).isNull().cast("int").alias("unknown_county"),
        *(
            expr(
                f"int({lookup.key} IS NOT NULL AND {lookup.label} IS NULL) AS {lookup.name}"
            )
            for lookup in LOOKUPS
        ),
    )


def validate_property_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the defective records that the extract would silently drop or leave undecoded, with one row per check.

    Validates schemas first and raises ``SchemaMismatch`` if a source column is missing or has the wrong type.
    """
    tables = (PROPERTIES, TRANSACTIONS, *LOOKUPS)
    run_concurrently(
        spark, *(partial(table.check_schema, spark, source_dir) for table in tables)
    )

    sale_defects_df = _count_transaction_defects(TRANSACTIONS.read(spark, source_dir))
    parcel_defects_df = _flag_parcel_defects(spark, source_dir)
    joined_df = sale_defects_df.join(parcel_defects_df, "parcelid", "full").selectExpr(
        "*",
        "if(parcelid IS NOT NULL AND parcels IS NULL, sales, 0) AS unknown_parcel",
        "int(sales IS NULL) AS no_transaction",
    )
    count_column_by_check = {
        **dict.fromkeys(
            [*sale_defects_df.drop("parcelid", "sales").columns, "unknown_parcel"],
            "sales",
        ),
        **dict.fromkeys(
            [*parcel_defects_df.drop("parcelid", "parcels").columns, "no_transaction"],
            "parcels",
        ),
    }

    def summarize_check(name: str, count_column: str) -> Column:
        return expr(
            f"struct('{name}' AS check_name, nvl(sum({count_column}), 0) AS checked, nvl(sum({name}), 0) AS failed)"
        )

    return joined_df.agg(
        array(
            *(summarize_check(*item) for item in count_column_by_check.items())
        ).alias("checks")
    ).select(inline("checks"))
