from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fenceline.plans import validate_property_sources
from fenceline.plans.deliveries import TransactionLedger
from fenceline.sources import files, workspace
from fenceline.sources.outputs import OutputFolder
from fenceline.sources.tables import TRANSACTIONS, SchemaMismatch, Table
from fenceline.sources.versioned import UpsertTable
from tests.support import NAN, rows, write_rows, write_sources

COUNTS_DDL = "key string, n bigint"


@pytest.fixture
def counts(spark, tmp_path, no_success_markers) -> UpsertTable:
    return UpsertTable(
        spark,
        str(tmp_path),
        COUNTS_DDL,
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        3,
    )


def test_upserts_are_idempotent_across_replays_and_compaction(counts, frame):
    assert rows(counts.read()) == []
    for version in (0, 0, 1, 2, 1, 2, 3):
        counts.upsert(frame([("all", 1), (f"only {version}", 1)], COUNTS_DDL), version)
    assert rows(counts.read()) == [
        ("all", 4),
        ("only 0", 1),
        ("only 1", 1),
        ("only 2", 1),
        ("only 3", 1),
    ]
    assert {tuple(path.split("/")[-3:-1]) for path in counts.read().inputFiles()} == {
        ("base", "version=2"),
        ("changes", "version=3"),
    }


def test_uncommitted_upsert_is_not_visible_and_can_be_retried(counts, frame, tmp_path):
    counts.upsert(frame([("a", 1)], COUNTS_DDL), 0)
    counts.upsert(frame([("a", 10)], COUNTS_DDL), 1)
    (tmp_path / "changes" / "version=1" / files.COMMIT_RECORD).unlink()
    assert rows(counts.read()) == [("a", 1)]
    counts.upsert(frame([("a", 10)], COUNTS_DDL), 1)
    assert rows(counts.read()) == [("a", 11)]


def test_read_raises_on_missing_data_file(counts, frame, tmp_path):
    counts.upsert(frame([("a", 1), ("b", 1)], COUNTS_DDL))
    min(tmp_path.glob("changes/version=0/*.parquet")).unlink()
    with pytest.raises(FileNotFoundError, match="has lost part-"):
        counts.read()


def test_intermediate_tables_are_deleted_on_context_exit(spark):
    with workspace.intermediate_tables(spark) as materialize:
        materialized_df = materialize(spark.range(3))
        assert rows(materialized_df) == [(0,), (1,), (2,)]
    assert not any(files.exists(spark, path) for path in materialized_df.inputFiles())


def test_ledger_updates_parcel_only_for_strictly_later_transaction(
    spark, frame, tmp_path, no_success_markers
):
    batches = {
        5: [
            (1, 0.1, "2017-06-01"),
            (2, 0.1, "2017-06-01"),
            (3, NAN, ""),
            (None, 0.1, "2017-06-01"),
        ],
        9: [(1, 0.1, "2017-06-01"), (2, 0.2, "2017-06-01"), (2, 0.2, "2017-06-01")],
        2: [(1, 0.9, "2017-01-01"), (3, None, None), (4, 0.4, None)],
    }
    for batch_id in (5, 9, 2, 9, 5):
        TransactionLedger(spark, str(tmp_path)).merge(
            frame(batches[batch_id], TRANSACTIONS.ddl), batch_id
        )
    assert rows(TransactionLedger(spark, str(tmp_path)).read()) == [
        (1, 0.1, "2017-06-01", 5, 5),
        (2, 0.2, "2017-06-01", 5, 9),
        (3, None, None, 5, 5),
        (4, 0.4, None, 2, 2),
    ]


@pytest.mark.parametrize(
    "name", ["notes.txt", "_notes.txt", "part-list.txt", "key=b", "key=a/notes.txt"]
)
def test_overwrite_raises_when_committed_output_contains_untracked_file(
    spark, frame, tmp_path, name
):
    output = OutputFolder(spark, str(tmp_path))
    for n in (1, 2):
        assert rows(output.write("counts", frame([("a", n)], COUNTS_DDL), "key")) == [
            ("a", n)
        ]
    (tmp_path / "counts" / name).write_text("keep")
    with pytest.raises(FileExistsError, match="is not replaced"):
        output.write("counts", frame([], COUNTS_DDL), "key")
    assert (tmp_path / "counts" / name).read_text() == "keep"


def test_load_or_compute_json_reuses_cached_result(spark, tmp_path):
    path = str(tmp_path / "model.json")
    assert (
        files.load_or_compute_json(spark, path, lambda: {"é": 0.1})
        == files.load_or_compute_json(spark, path, dict)
        == {"é": 0.1}
    )


def test_source_validation_raises_on_schema_mismatch(spark, tmp_path):
    sources = write_sources(tmp_path)
    write_rows(
        Table("", {"parcelid": "string", "logerror": "double"}),
        [],
        tmp_path / f"{TRANSACTIONS.name}.parquet",
    )
    with pytest.raises(
        SchemaMismatch,
        match="parcelid should be bigint but is string; transactiondate .* absent",
    ):
        validate_property_sources(spark, sources)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    mock_context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    configured_session = SimpleNamespace(
        sparkContext=mock_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert workspace.get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=mock_context, conf={}))
