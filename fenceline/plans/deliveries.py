"""A persisted table of each parcel's latest transaction, maintained by upserting numbered batches (deliveries)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct

from fenceline.plans.extract import RECENCY_COLUMNS, get_latest_transactions
from fenceline.sources.tables import TRANSACTIONS
from fenceline.sources.versioned import VERSION_COLUMN, UpsertTable


def _merge_latest_transactions(rows: DataFrame) -> DataFrame:
    # Break ties in favour of the earliest version so that replaying a delivery is idempotent.
    latest = F.max(struct(*RECENCY_COLUMNS, -col(VERSION_COLUMN), "changed_by"))
    merged_df = rows.groupBy("parcelid").agg(
        latest.alias("latest"),
        min_by("inserted_by", VERSION_COLUMN).alias("inserted_by"),
    )
    return merged_df.select(
        "parcelid",
        "latest.logerror",
        "latest.transactiondate",
        "inserted_by",
        "latest.changed_by",
    )


class TransactionLedger:
    """The latest transaction per parcel, with the IDs of the deliveries that inserted and last updated each row.

    Handles late and duplicate deliveries. Merges are atomic: an interrupted merge leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str):
        ddl = f"{TRANSACTIONS.ddl}, inserted_by int, changed_by int"
        self._table = UpsertTable(spark, folder, ddl, _merge_latest_transactions)

    def merge(self, transactions_df: DataFrame, delivery_id: int) -> None:
        """Upsert a delivery: insert new parcels, and update existing ones only for a strictly later transaction."""
        delivery_col = lit(delivery_id)
        self._table.upsert(
            get_latest_transactions(transactions_df).withColumns(
                {"inserted_by": delivery_col, "changed_by": delivery_col}
            )
        )

    def read(self) -> DataFrame:
        return self._table.read()
