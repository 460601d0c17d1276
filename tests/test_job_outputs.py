"""Tests for the outputs that jobs write in addition to their returned DataFrame, and for rerun behavior."""

import gzip
import json
from collections import Counter

import pytest

from fenceline import cli, plans
from fenceline.functions.missing import nan_to_null
from fenceline.operators.outliers import trim_outliers
from fenceline.plans import (
    cleaning_sql,
    customer_exports_sql,
    error_analysis_sql,
    error_charts_sql,
    report,
    report_sql,
)
from fenceline.plans.customers import MEASURES
from fenceline.plans.extract import read_extract
from fenceline.plans.extract_sql import ACQUIRE_LATEST_SNAPSHOT
from fenceline.sources.csv import load_cached_csv, read_csv
from fenceline.sources.tables import load_table
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    rows,
    run_sql,
    run_sql_to_pandas,
    write_sources,
)

EDGE_CASE_HOMES_DROPPED_COLUMNS = {"basementsqft", "lotsize"}


def read_json(path) -> dict:
    return json.loads(path.read_text())


def test_cache_hit_does_not_read_sources(spark, odd_sources, tmp_path):
    cache_dir = str(tmp_path / "cache")
    fresh_df = plans.acquire_latest_snapshot(spark, odd_sources, cache_dir)
    cached_df = plans.acquire_latest_snapshot(
        spark, str(tmp_path / "nowhere"), cache_dir
    )
    assert cached_df.schema == fresh_df.schema
    assert rows(cached_df) == rows(fresh_df)


def test_cache_writes_gzip_csv_and_still_reads_uncompressed_csv(spark, tmp_path):
    parcels = [
        {"parcelid": key, "propertyzoningdesc": f' "R{key}",\né '}
        for key in range(2_000)
    ]
    sales = [(key, key / 7, "2017-03-01") for key in range(2_000)]
    sources = write_sources(
        tmp_path / "sources", properties_2017=parcels, predictions_2017=sales
    )
    extract_df = read_extract(spark, sources)
    cache_dir = tmp_path / "cache"
    uncompressed_cache = load_cached_csv(
        spark, str(cache_dir / "extract"), extract_df.schema.toDDL(), lambda: extract_df
    )
    expected = rows(uncompressed_cache.rows)
    assert len(expected) == len(parcels)
    assert (
        rows(
            plans.acquire_latest_snapshot(
                spark, str(tmp_path / "nowhere"), str(cache_dir)
            )
        )
        == expected
    )
    assert (
        rows(
            plans.acquire_latest_snapshot(spark, sources, str(cache_dir), refresh=True)
        )
        == expected
    )

    csv_parts, gzip_parts = (
        [
            part.read_bytes()
            for part in cache_dir.glob(f"extract/version={version}/part-*")
        ]
        for version in (0, 1)
    )
    assert 0 < sum(map(len, gzip_parts)) < sum(map(len, csv_parts)) / 2
    assert all(
        gzip.decompress(part).decode().startswith(",".join(extract_df.columns) + "\n")
        for part in gzip_parts
    )


def test_clean_properties_writes_retained_columns_and_summary(
    spark, odd_sources, tmp_path
):
    returned_df = plans.clean_properties(spark, odd_sources, str(tmp_path))
    written_df = spark.read.parquet(str(tmp_path / "cleaned"))
    assert EDGE_CASE_HOMES_DROPPED_COLUMNS <= set(returned_df.columns) - set(
        written_df.columns
    )
    assert rows(written_df) == rows(returned_df.select(*written_df.columns))
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "summary")),
        odd_sources,
        cleaning_sql.SUMMARIZE_PROPERTIES,
    )

    sorted_homes_sql = f"{cleaning_sql.STAGE_CTES} FROM single_family ORDER BY transactiondate NULLS FIRST, parcelid"
    _, homes = run_sql(odd_sources, sorted_homes_sql)
    assert read_json(tmp_path / "shape.json") == {
        "row_count": len(homes),
        "column_count": 58,
    }
    assert [
        row[1:] for row in rows(spark.read.parquet(str(tmp_path / "first_rows")))
    ] == homes[:3]


def test_each_split_partition_is_readable_independently(spark, odd_sources, tmp_path):
    homes_df = plans.split_properties(spark, odd_sources, str(tmp_path))
    for name in ("train", "validate", "test"):
        partition_df = spark.read.parquet(str(tmp_path / "homes" / f"split={name}"))
        assert rows(partition_df) == rows(
            homes_df.where(homes_df["split"] == name).select(*partition_df.columns)
        )
    malformed_dates = {
        raw_date
        for _, raw_date in rows(spark.read.parquet(str(tmp_path / "malformed_dates")))
    }
    assert "pending" in malformed_dates
    assert "2018-01-01" not in malformed_dates


def test_saved_scaler_ranges_match_training_set(spark, tiny_sources, tmp_path):
    scaled_df = plans.scale_property_splits(spark, tiny_sources, str(tmp_path))
    train_pdf = run_sql_to_pandas(tiny_sources, f"{cleaning_sql.STAGE_CTES} FROM train")
    assert read_json(tmp_path / "ranges.json") == {
        c: [train_pdf[c].min(), train_pdf[c].max()] for c in scaled_df.columns[2:]
    }


def test_rerun_completes_interrupted_report(spark, odd_sources, tmp_path, monkeypatch):
    report_dir = tmp_path / "report"
    cache_dir = str(tmp_path / "cache")

    def fail(*_):
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up outage"):
        patch.setattr(report, "write_training_set", fail)
        plans.exploration_report(spark, odd_sources, str(report_dir), cache_dir)
    assert not read_json(report_dir / "status.json")["complete"]

    plans.exploration_report(
        spark, str(tmp_path / "nowhere"), str(report_dir), cache_dir
    )
    assert read_json(report_dir / "status.json")["complete"]
    reference_queries = {
        "verdicts": report_sql.EXPLORATION_REPORT,
        "explore_error_drivers": error_analysis_sql.EXPLORE_ERROR_DRIVERS,
        **{name: getattr(error_charts_sql, name.upper()) for name in report.CHARTS},
    }
    for name, query in reference_queries.items():
        assert_matches_sql(
            spark.read.parquet(str(report_dir / name)), odd_sources, query
        )

    exported_df = read_csv(spark, str(report_dir / "training_set"))
    assert not EDGE_CASE_HOMES_DROPPED_COLUMNS & set(exported_df.columns)
    expected_sql = (
        f"SELECT parcelid, inverselogerror FROM ({cleaning_sql.EXPORT_TRAINING_SET})"
    )
    assert_matches_sql(
        exported_df.select("parcelid", "inverselogerror"), odd_sources, expected_sql
    )
    with_zip_pdf = (
        exported_df.select("regionidzip", "censustractandblock")
        .toPandas()
        .dropna(subset="regionidzip")
    )
    assert read_json(report_dir / "area_coverage.json") == {
        "zips_tested": with_zip_pdf["regionidzip"].nunique(),
        "rows_without_census_code": (
            ~with_zip_pdf["censustractandblock"].between(1e13, 1e14, inclusive="left")
        ).sum(),
    }


def test_prepare_customers_writes_one_column_per_feature(spark, odd_sources, tmp_path):
    long_df = plans.prepare_customers(spark, odd_sources, str(tmp_path))
    fitted_params = read_json(tmp_path / "preparation.json")
    train_df = spark.read.parquet(str(tmp_path / "customers" / "split=train"))
    assert train_df.columns == [
        "customer_id",
        *MEASURES,
        *fitted_params["genders"]["column_names"].values(),
    ]
    assert train_df.count() == fitted_params["split"]["sizes"]["train"]
    inlier_count = long_df.select("customer_id").distinct().count()
    assert read_json(tmp_path / "row_counts.json") == {
        "with_outliers": 205,
        "without_outliers": inlier_count,
    }


def test_customer_outlier_job_writes_inlier_rows(spark, odd_sources, tmp_path):
    plans.customer_outlier_rows(spark, odd_sources, str(tmp_path))
    inlier_ids = rows(
        plans.prepare_customers(spark, odd_sources).select("customer_id").distinct()
    )
    assert (
        rows(spark.read.parquet(str(tmp_path / "trimmed")).select("customer_id"))
        == inlier_ids
    )


def test_sequential_trimming_writes_rows_within_all_fences(
    spark, tiny_sources, tmp_path
):
    steps = rows(
        plans.trim_property_outliers_in_turn(spark, tiny_sources, str(tmp_path))
    )
    predicate = " AND ".join(
        f"{c} > '{lower}'::DOUBLE AND {c} < '{upper}'::DOUBLE"
        for _, c, lower, upper, *_ in steps
    )
    written_df = spark.read.parquet(str(tmp_path / "trimmed"))
    assert written_df.count() == steps[-1][-1] > 0
    assert_matches_sql(
        written_df, tiny_sources, f"FROM ({ACQUIRE_LATEST_SNAPSHOT}) WHERE {predicate}"
    )


def test_trim_all_numeric_columns_writes_retained_rows_unchanged(
    spark, odd_sources, tmp_path
):
    result_df = plans.trim_all_numeric_columns(spark, odd_sources, str(tmp_path))
    for name, key in (("mall_customers", "customer_id"), ("iris_flowers", "flower_id")):
        source_df = load_table(spark, odd_sources, name)
        written_df = spark.read.parquet(str(tmp_path / name))
        assert rows(written_df) == rows(trim_outliers(source_df, key=key)) != []
        assert rows(written_df.select(key)) == rows(
            result_df.where(f"kept AND table_name = '{name}'").select("row_id")
        )


def test_dense_columns_output_matches_sparse_column_report(
    spark, tiny_sources, tmp_path
):
    report_rows = plans.sparse_column_report(
        spark, tiny_sources, str(tmp_path)
    ).collect()
    expected_df = load_table(spark, tiny_sources, "properties_2017").select(
        *(row[0] for row in report_rows if row.kept)
    )
    written_df = spark.read.parquet(str(tmp_path / "dense_columns"))
    assert written_df.columns == expected_df.columns
    assert rows(nan_to_null(written_df)) == rows(nan_to_null(expected_df))


def test_summarize_customers_writes_first_rows_and_missing_counts(
    spark, odd_sources, tmp_path
):
    plans.summarize_customers(spark, odd_sources, str(tmp_path))
    _, customers = run_sql(odd_sources, "FROM mall_customers ORDER BY customer_id")
    assert [
        row[1:] for row in rows(spark.read.parquet(str(tmp_path / "first_rows")))
    ] == customers[:3]
    expected = sorted(
        (missing, 25.0 * missing, n)
        for missing, n in Counter(row.count(None) for row in customers).items()
    )
    assert rows(spark.read.parquet(str(tmp_path / "missing_by_row"))) == expected


def test_csv_quarantine_is_idempotent(spark, odd_sources, tmp_path):
    for _ in range(2):
        plans.load_customer_csv(spark, odd_sources, str(tmp_path))
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_matches_sql(
        quarantine_df, odd_sources, customer_exports_sql.CUSTOMER_CSV_REJECTS
    )


def test_transaction_history_is_sorted(spark, odd_sources, no_broadcasts):
    ordinals = [
        row.ordinal
        for row in plans.transactions_in_date_order(spark, odd_sources).collect()
    ]
    assert ordinals == list(range(1, len(ordinals) + 1))


def test_scans_use_column_pruning_and_predicate_pushdown(
    spark, odd_sources, no_broadcasts
):
    preview_plan = get_physical_plan(plans.first_snapshot_rows(spark, odd_sources))
    assert (
        "struct<parcelid:bigint,bathroomcnt:double,bedroomcnt:double,taxvaluedollarcnt:double>"
        in preview_plan
    )
    assert "typeid" not in preview_plan

    single_unit_plan = get_physical_plan(plans.single_unit_homes(spark, odd_sources))
    assert "LessThanOrEqual(unitcnt,1)" in single_unit_plan
    assert "hashpartitioning" not in single_unit_plan


def test_cli_runs_job_with_options(spark, odd_sources, tmp_path, capsys):
    cli.main(
        ["split_holdout", odd_sources, "--output-dir", str(tmp_path), "--seed", "7"]
    )
    assert "parcelid" in capsys.readouterr().out
    assert rows(spark.read.parquet(str(tmp_path / "result"))) == rows(
        plans.split_holdout(spark, odd_sources, seed=7)
    )
