"""Tests for the jobs and the pipeline on sample tables and on synthetic edge-case and empty tables."""

import hashlib
import math
import re
import zlib
from pathlib import Path
from random import Random

import duckdb
import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from fenceline.llm import jobs, jobs_sql
from fenceline.sources.tables import load_table
from fenceline.sources.workspace import materialize
from tests.llm.corpus import (
    SCHEMAS,
    replace_random_words,
    generate_text,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.test_pii import find_spans_naive
from tests.support import assert_rows_equal, rows

PER_DOCUMENT_JOBS = [
    jobs.shard_documents,
    jobs.group_near_duplicates,
    jobs.scan_licenses,
    jobs.find_personal_data,
    jobs.score_quality,
    jobs.flag_contamination,
    jobs.identify_languages,
]


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    rng = Random(0)
    page = generate_text(rng, 200)
    item = generate_text(rng, 30)
    texts = [
        None,
        "",
        "12 34",
        page,
        page,
        replace_random_words(rng, page, 2),
        f"{generate_text(rng, 50)} {item}",
    ]
    texts += [
        f"{generate_text(rng, 40)} jo@example.com",
        generate_text(rng, 30_000),
        generate_text(rng, 20),
    ]
    documents = [
        (doc_id, text, "north" if doc_id % 3 else None, None, None)
        for doc_id, text in enumerate(texts)
    ]
    vectors = [
        [0.5, -0.26],
        None,
        [math.nan, 1.0],
        [None, 1.0],
        [math.inf, 0.0],
        [0.1, 0.2],
        [0.1, 0.2],
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=documents,
        labels=[
            (0, 0, 0),
            (1, None, 0),
            (2, 0, None),
            (3, 1, 0),
            (8, 1, 0),
            (99, 1, 0),
        ],
        benchmark=[(1, item), (2, None)],
        embeddings=[(10 * i, vector, None) for i, vector in enumerate(vectors)],
    )


def run_job_and_join_documents(job, spark, sources: str) -> pd.DataFrame:
    documents = pd.DataFrame(read_rows(sources, "documents"))
    joined = (
        job(spark, sources).toPandas().merge(documents, on="doc_id", validate="1:1")
    )
    assert len(joined) == len(documents)
    return joined


@pytest.mark.parametrize("sources", ["typical_sources", "odd_corpus"])
@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.search_embeddings, jobs_sql.SEARCH_EMBEDDINGS),
        (jobs.group_near_duplicates, jobs_sql.GROUP_NEAR_DUPLICATES),
    ],
    ids=["search", "near duplicates"],
)
def test_job_matches_reference_sql(spark, request, sources, job, statement):
    source_dir = request.getfixturevalue(sources)
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(str(Path(source_dir, f"{name}.parquet"))).create(
                name
            )
        assert_rows_equal(job(spark, source_dir), connection.sql(statement).fetchall())


def test_shards_are_balanced_and_colocate_identical_texts(spark, typical_sources):
    sharded = run_job_and_join_documents(jobs.shard_documents, spark, typical_sources)
    text_bytes = sharded["text"].str.encode("utf-8")
    assert list(sharded["size"]) == list(text_bytes.map(len) + 16)
    assert list(sharded["text_crc32"]) == list(text_bytes.map(zlib.crc32))
    assert set(sharded.groupby("text")["shard"].nunique()) == {1}
    shard_sizes = sharded.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(40))
    assert (
        shard_sizes.max()
        <= shard_sizes.mean() + sharded.groupby("text")["size"].sum().max()
    )


def test_finds_license_notices_without_false_positives(spark, typical_sources):
    scanned = run_job_and_join_documents(jobs.scan_licenses, spark, typical_sources)
    license_by_keyword = {
        "Apache": "Apache-2.0",
        "MIT": "MIT",
        "GNU": "GPL-3.0",
        "CC": "CC-BY-NC-4.0",
        "reserved": "proprietary",
    }
    expected = (
        scanned["text"]
        .str.extract(r"(?:under(?: the)?|All rights) (Apache|MIT|GNU|CC|reserved)")[0]
        .map(license_by_keyword)
    )
    assert expected.count() > 10
    assert list(scanned["license"].fillna(scanned["family"])) == list(
        expected.fillna("none")
    )


def test_pii_digests_match_naive_implementation(spark, typical_sources):
    for row in run_job_and_join_documents(
        jobs.find_personal_data, spark, typical_sources
    ).itertuples():
        spans = find_spans_naive(row.text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == counts


def test_quality_is_predicted_for_held_out_documents(spark, typical_sources):
    scored = run_job_and_join_documents(jobs.score_quality, spark, typical_sources)
    assert list(scored["held_out"]) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored["doc_id"]
    ]
    assert list(scored["predicted"]) == list(scored["score"].between(0.3, 1))
    held_out = scored[scored["held_out"]].merge(
        pd.DataFrame(read_rows(typical_sources, "labels"))
    )
    assert (held_out["predicted"] == held_out["quality"]).groupby(
        held_out["quality"]
    ).mean().min() >= 0.9


def test_languages_are_predicted_for_held_out_documents(spark, typical_sources):
    predictions = run_job_and_join_documents(
        jobs.identify_languages, spark, typical_sources
    )
    assert list(predictions["held_out"]) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions["doc_id"]
    ]
    assert (predictions["lang_pred"] == predictions["lang"])[
        predictions["held_out"]
    ].mean() >= 0.98
    assert predictions["score"].between(0, 1).all()


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    id_hashes = {doc_id: zlib.crc32(str(doc_id).encode()) for doc_id in range(40)}
    documents = [
        (doc_id, "one text", "hidden" if id_hash % 4 == 2 else "shown", "", 8)
        for doc_id, id_hash in id_hashes.items()
    ]
    labels = [
        (doc_id, int(id_hash % 5 == 0), 0) for doc_id, id_hash in id_hashes.items()
    ]
    sources = write_corpus(tmp_path, documents=documents, labels=labels)
    assert {
        row.lang_pred for row in jobs.identify_languages(spark, sources).collect()
    } == {"shown"}
    assert {row.score for row in jobs.score_quality(spark, sources).collect()} == {0.0}


def test_flags_exactly_the_documents_containing_a_benchmark_item(
    spark, typical_sources
):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalize(row["text"]) for row in read_rows(typical_sources, "benchmark")]
    flagged = run_job_and_join_documents(
        jobs.flag_contamination, spark, typical_sources
    )
    expected = [
        any(item in text for item in items) for text in flagged["text"].map(normalize)
    ]
    assert any(expected)
    assert list(flagged["contaminated"]) == expected


def test_packed_segment_checksums_match_token_ids(spark, odd_corpus):
    tokenizer = jobs.load_packing_vocabulary().tokenizer()
    texts = {
        row["doc_id"]: row["text"] or "" for row in read_rows(odd_corpus, "documents")
    }
    token_ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 2], "<u4")
        for doc_id, text in texts.items()
    }
    segments = jobs.pack_sequences(spark, odd_corpus).collect()
    assert sum(segment.length for segment in segments) == sum(
        map(len, token_ids.values())
    )
    assert max(segment.length for segment in segments) == 4096
    assert all(
        segment.ids_crc32
        == zlib.crc32(token_ids[segment.doc_id][segment.start :][: segment.length])
        for segment in segments
    )


def test_token_shards_are_written_to_output_directory(spark, odd_corpus, tmp_path):
    index_df = jobs.write_token_shards(spark, odd_corpus, str(tmp_path))
    assert [path.stat().st_size for path in (tmp_path / "shards").glob("*.bin")] == [
        index_df.count() * 2048 * 2
    ]


@pytest.mark.parametrize("job", PER_DOCUMENT_JOBS)
def test_job_returns_one_row_per_edge_case_document(spark, odd_corpus, job):
    run_job_and_join_documents(job, spark, odd_corpus)


def test_each_pipeline_stage_produces_expected_output(spark, odd_corpus):
    source_df = load_table(spark, odd_corpus, "documents")
    df, doc_ids_by_stage = (
        with_conflicting_columns(source_df.union(source_df.where("doc_id = 9"))),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, df = df.dtypes, materialize(stage(spark, df, odd_corpus))
        assert df.dtypes == input_dtypes
        doc_ids_by_stage[name] = [doc_id for doc_id, in rows(df.select("doc_id"))]
    assert doc_ids_by_stage == {
        "language_id": [3, 4, 5, 6, 7, 8, 9, 9],
        "near_duplicates": [3, 6, 7, 8, 9],
        "decontamination": [3, 7, 8, 9],
        "personal_data": [3, 7, 8, 9],
    }
    redacted_row = df.where("doc_id = 7").first()
    assert redacted_row.text.endswith(" <EMAIL>")
    assert redacted_row.n_chars == len(redacted_row.text)

    packed_df = corpus_pipeline.STAGES[-1][1](spark, df, odd_corpus).select(
        "doc_id", "start", "ids"
    )
    assert rows(
        corpus_pipeline.run(spark, odd_corpus).select(*packed_df.columns)
    ) == rows(packed_df)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus(tmp_path))) == []
