"""Verify that streaming results are independent of arrival order, batching and restarts."""

import re
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fenceline import streaming
from fenceline.plans.customer_exports_sql import CUSTOMER_CSV_REJECTS
from fenceline.plans.shared_sql import SALE_DATE
from fenceline.sources.bucketed import BucketedCopy
from fenceline.sources.tables import CUSTOMER_LINES, CUSTOMERS, TRANSACTIONS, Table
from fenceline.sources.versioned import VersionedTable
from fenceline.streaming import customers_sql, transactions_sql
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    ALL_TABLES,
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    rows,
    write_rows,
)


class StreamingSourceFixture:
    """Edge-case source tables, with one table split into three files to simulate a stream."""

    def __init__(self, folder: Path, streaming_table: Table):
        self.sources = str(folder / "sources")
        self.output = str(folder / "output")
        self._arriving = streaming_table
        self._rows = generate_edge_case_tables()
        for table in ALL_TABLES:
            if table != streaming_table:
                write_rows(
                    table,
                    self._rows[table.name],
                    Path(self.sources, f"{table.name}.parquet"),
                )

    def deliver(self, *parts: int) -> None:
        name = self._arriving.name
        for part in parts:
            write_rows(
                self._arriving,
                self._rows[name][part::3],
                Path(self.sources, f"{name}.parquet/{part}.parquet"),
            )

    def forget_last_commit(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash after a batch is written but before it commits."""
        commits_dir = Path(self.output, "progress", "commits")
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in commits_dir.glob(f"*{last_batch_id}*"):
            path.unlink()

    def run_with_restart(self, spark, job):
        self.deliver(2)
        job(spark, self.sources, self.output)
        self.forget_last_commit()
        self.deliver(0, 1)
        return job(spark, self.sources, self.output, files_per_batch=1)


def test_latest_snapshot(spark, tmp_path, no_success_markers):
    feed = StreamingSourceFixture(tmp_path, TRANSACTIONS)
    snapshot_df = feed.run_with_restart(spark, streaming.stream_latest_snapshot)
    assert_matches_sql(
        snapshot_df, feed.sources, transactions_sql.STREAM_LATEST_SNAPSHOT
    )


def test_monthly_errors_and_undated_rows(
    spark, tmp_path, no_broadcasts, no_success_markers
):
    feed = StreamingSourceFixture(tmp_path, TRANSACTIONS)
    monthly_df = feed.run_with_restart(spark, streaming.stream_monthly_county_error)
    assert_matches_sql(
        monthly_df, feed.sources, transactions_sql.STREAM_MONTHLY_COUNTY_ERROR
    )
    undated_df = spark.read.parquet(f"{feed.output}/undated").select(
        "parcelid", "transactiondate"
    )
    expected_sql = f"SELECT parcelid, transactiondate FROM predictions_2017 WHERE {SALE_DATE} IS NULL"
    assert_matches_sql(undated_df, feed.sources, expected_sql)


def test_zip_alerts_recover_from_failure_between_merge_and_publish(
    spark, tmp_path, monkeypatch
):
    feed = StreamingSourceFixture(tmp_path, TRANSACTIONS)
    feed.deliver(0, 1, 2)
    original_write = VersionedTable.write

    def fail_on_second_alerts_write(table: VersionedTable, version: int, df) -> None:
        if table.folder.endswith("alerts") and version == 1:
            raise OSError("made-up outage")
        original_write(table, version, df)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up outage"
    ):
        patch.setattr(VersionedTable, "write", fail_on_second_alerts_write)
        streaming.stream_zip_error_alerts(
            spark, feed.sources, feed.output, files_per_batch=1
        )
    alerts_df = streaming.stream_zip_error_alerts(
        spark, feed.sources, feed.output, files_per_batch=1
    )
    assert_matches_sql(
        alerts_df, feed.sources, transactions_sql.STREAM_ZIP_ERROR_ALERTS
    )
    assert rows(
        spark.read.parquet(f"{feed.output}/alerts").select("version").distinct()
    ) == [(0,), (1,), (2,)]


def test_customer_upsert_quarantines_malformed_lines_exactly_once(
    spark, tmp_path, no_success_markers
):
    feed = StreamingSourceFixture(tmp_path, CUSTOMER_LINES)
    customers_df = feed.run_with_restart(spark, streaming.stream_customer_csv_upsert)
    assert_matches_sql(
        customers_df, feed.sources, customers_sql.STREAM_CUSTOMER_CSV_UPSERT
    )
    quarantine_df = spark.read.parquet(f"{feed.output}/quarantine").drop("version")
    assert_matches_sql(quarantine_df, feed.sources, CUSTOMER_CSV_REJECTS)


def test_outlier_bounds_are_not_recomputed_on_restart(spark, tmp_path):
    feed = StreamingSourceFixture(tmp_path, TRANSACTIONS)
    input_dir = Path(feed.sources, f"{TRANSACTIONS.name}.parquet")
    write_rows(
        TRANSACTIONS, [(1, 0.0, "a")] * 4 + [(2, 1.0, "b")], input_dir / "first.parquet"
    )
    streaming.stream_error_outliers(spark, feed.sources, feed.output)
    feed.forget_last_commit()
    write_rows(TRANSACTIONS, [(None, -1.0, None)] * 9, input_dir / "second.parquet")
    expected = [(None, None, -1.0, 0.1, "lower", 1.0)] * 9 + [
        (2, "b", 1.0, 10.0, "upper", 1.0)
    ]
    assert (
        rows(streaming.stream_error_outliers(spark, feed.sources, feed.output))
        == expected
    )


def test_segment_model_is_not_refitted_on_restart(spark, tmp_path, odd_sources):
    feed = StreamingSourceFixture(tmp_path, CUSTOMER_LINES)
    feed.deliver(1)
    streaming.stream_assign_segments(spark, feed.sources, feed.output)
    feed.forget_last_commit()
    write_rows(CUSTOMERS, [], Path(feed.sources, f"{CUSTOMERS.name}.parquet"))
    feed.deliver(0, 2)
    resumed_df = streaming.stream_assign_segments(
        spark, feed.sources, feed.output, files_per_batch=1
    )
    assert_rows_equal(
        resumed_df, rows(streaming.stream_assign_segments(spark, odd_sources))
    )


def test_bucketed_join_does_not_shuffle_parcel_side(
    spark, frame, tmp_path, no_broadcasts
):
    def get_bucketed_copy(label: str | None) -> BucketedCopy:
        if label:
            properties_df = spark.range(100).selectExpr(
                "id AS parcelid", f"'{label}' AS storydesc"
            )
            properties_df.write.parquet(str(tmp_path / "the roll"), mode="overwrite")
        return BucketedCopy(
            spark.read.parquet(str(tmp_path / "the roll")),
            "parcelid",
            str(tmp_path / "copies"),
        )

    batch_df = frame(
        [(7, 0.1, "2017-01-01")] * 50 + [(None, None, None)], TRANSACTIONS.ddl
    )
    joined_df = get_bucketed_copy("old").rows_for(batch_df)
    parcel_side_plan = re.search(
        r"SortMergeJoin(.*?)Scan parquet", get_physical_plan(joined_df), re.DOTALL
    )[1]
    assert "Exchange" not in parcel_side_plan
    assert rows(joined_df) == [(7, "old")]
    assert sorted(get_bucketed_copy(None).rows_for(batch_df).inputFiles()) == sorted(
        joined_df.inputFiles()
    )
    assert rows(get_bucketed_copy("new").rows_for(batch_df)) == [(7, "new")]
    assert spark.catalog.listTables() == []
