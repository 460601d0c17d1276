import json
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from fenceline.llm.jobs import load_lossless_vocabulary, load_packing_vocabulary
from fenceline.llm.packing import pack_documents
from fenceline.llm.token_shards import (
    MANIFEST_FILENAME,
    read_training_shards,
    compute_training_slots,
    write_training_shards,
)
from tests.llm.corpus import TEXTS_DDL, generate_text, with_conflicting_columns
from tests.support import get_physical_plan, rows

SMALL_LAYOUT_OPTIONS = {
    "sequence_length": 32,
    "shard_sequences": 200,
    "run_bytes": 20_000,
}


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    rng = Random(0)
    edge_cases = [
        (-1, None),
        (-2, ""),
        (-3, "Twice."),
        (-3, "Twice."),
        (None, "No key, 中文 <|endoftext|>\r\n  "),
    ]
    return [
        *edge_cases,
        (-4, generate_text(rng, 6_000)),
        *((doc_id, generate_text(rng, doc_id * 3, "south")) for doc_id in range(50)),
    ]


@pytest.mark.parametrize("partitions", [1, 3])
def test_packing_splits_documents_into_power_of_two_sequences(
    frame, records, configure, partitions
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = with_conflicting_columns(
        frame(records, TEXTS_DDL).coalesce(partitions), "ids", "first_id"
    )
    packed_df = pack_documents(df, load_packing_vocabulary(), max_length=256)
    tokenizer = load_packing_vocabulary().tokenizer()
    expected = Counter()
    for doc_id, text in records:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        start = 0
        while start < len(ids):
            length = min(256, 1 << (len(ids) - start).bit_length() - 1)
            expected[
                doc_id,
                start,
                length,
                len(ids),
                np.array(ids[start : start + length], "<u4").tobytes(),
            ] += 1
            start += length

    sequences = packed_df.coalesce(1).collect()
    assert (
        Counter((*sequence[:4], bytes(sequence.ids)) for sequence in sequences)
        == expected
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert "Exchange" not in get_physical_plan(packed_df)

    lengths_by_batch = defaultdict(list)
    for sequence in sequences:
        lengths_by_batch[sequence.batch_id].append(sequence.length)
    assert all(
        len(set(lengths)) == 1 and sum(lengths) <= 256
        for lengths in lengths_by_batch.values()
    )
    assert (
        max(
            Counter(
                lengths[0]
                for lengths in lengths_by_batch.values()
                if sum(lengths) < 256
            ).values()
        )
        <= partitions
    )


def test_packing_handles_empty_input_and_rejects_invalid_max_length(frame):
    assert rows(pack_documents(frame([], TEXTS_DDL), load_packing_vocabulary())) == []
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(frame([], TEXTS_DDL), load_packing_vocabulary(), max_length=1000)


@pytest.mark.parametrize("total", [1, 2, 3, 4, 5, 17, 1_000, 4_096, 4_097])
def test_training_slots_form_a_permutation(total):
    assert sorted(compute_training_slots(np.arange(total), total, key=-7)) == list(
        range(total)
    )


def test_training_slots_are_pseudorandom_and_deterministic_per_key():
    sequence_ids = np.arange(20_000)
    slots_a, slots_b = (
        compute_training_slots(sequence_ids, len(sequence_ids), key) for key in (0, 1)
    )
    assert (
        np.abs(
            np.corrcoef([sequence_ids, slots_a, slots_b, np.roll(slots_a, 1)])
            - np.eye(4)
        ).max()
        < 0.03
    )
    assert (
        compute_training_slots(sequence_ids[::7], len(sequence_ids), 0).tolist()
        == slots_a[::7].tolist()
    )
    assert compute_training_slots(np.array([10**12 - 1]), 10**12, 0) < 10**12


def test_shards_round_trip_all_documents_and_support_resumed_reads(
    frame, records, tmp_path
):
    vocabulary = load_lossless_vocabulary()
    df = with_conflicting_columns(frame(records, TEXTS_DDL), "slot")
    index_rows = sorted(
        write_training_shards(
            df, vocabulary, str(tmp_path), **SMALL_LAYOUT_OPTIONS
        ).collect()
    )
    sequences = list(read_training_shards(str(tmp_path)))
    assert (
        [row.slot for row in index_rows]
        == sorted(row.sequence_id for row in index_rows)
        == list(range(len(sequences)))
    )
    for row, sequence in zip(index_rows, sequences, strict=True):
        assert (row.shard, row.byte_offset) == (row.slot // 200, row.slot % 200 * 64)
        assert row.ids_crc32 == zlib.crc32(sequence)

    ordered_rows = sorted(index_rows, key=lambda row: row.sequence_id)
    ids = np.concatenate([sequences[row.slot][: row.n_tokens] for row in ordered_rows])
    documents = [
        tokens[:-1].tolist()
        for tokens in np.split(ids, np.flatnonzero(ids == vocabulary.end_id) + 1)[:-1]
    ]
    assert Counter(vocabulary.tokenizer().decode_batch(documents)) == Counter(
        text or "" for _, text in records
    )
    for start_slot in (200, 333, len(sequences), len(sequences) + 500):
        np.testing.assert_array_equal(
            list(read_training_shards(str(tmp_path), start_slot)),
            sequences[start_slot:],
        )


def test_index_maps_every_token_to_its_document(frame, records, tmp_path, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    vocabulary = load_lossless_vocabulary()
    index_df = write_training_shards(
        frame(records, TEXTS_DDL), vocabulary, str(tmp_path), **SMALL_LAYOUT_OPTIONS
    )
    sequences = list(read_training_shards(str(tmp_path)))
    tokens_by_doc_id = defaultdict(list)
    for row in index_df.orderBy("sequence_id").collect():
        ids = sequences[row.slot][: row.n_tokens]
        segments = np.split(ids, np.flatnonzero(ids[:-1] == vocabulary.end_id) + 1)
        for doc_id, segment in zip(row.doc_ids, segments, strict=True):
            tokens_by_doc_id[doc_id] += segment.tolist()

    tokenizer = vocabulary.tokenizer()
    expected = defaultdict(list)
    for doc_id, text in records:
        expected[doc_id] += [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            vocabulary.end_id,
        ]
    assert tokens_by_doc_id == expected


def test_retried_write_is_byte_identical_regardless_of_partitioning(
    frame, records, tmp_path, configure
):
    def write_and_read_shards(df) -> dict:
        write_training_shards(
            df,
            load_lossless_vocabulary(),
            str(tmp_path / "my shards"),
            **SMALL_LAYOUT_OPTIONS,
        )
        return {
            path.name: path.read_bytes()
            for path in (tmp_path / "my shards").glob("shard-*")
        }

    original_shards = write_and_read_shards(frame(records, TEXTS_DDL))
    with pytest.raises(FileExistsError):
        write_and_read_shards(frame([], TEXTS_DDL))
    for name in (MANIFEST_FILENAME, max(original_shards)):
        (tmp_path / "my shards" / name).unlink()
    configure("spark.sql.shuffle.partitions", 3)
    assert (
        write_and_read_shards(frame(records[::-1], TEXTS_DDL).repartition(5))
        == original_shards
    )


def test_empty_input_writes_manifest_without_shards(frame, tmp_path):
    assert (
        rows(
            write_training_shards(
                frame([], TEXTS_DDL), load_lossless_vocabulary(), str(tmp_path)
            )
        )
        == []
    )
    assert json.loads((tmp_path / MANIFEST_FILENAME).read_text())["sequences"] == 0
    assert list(read_training_shards(str(tmp_path))) == []
