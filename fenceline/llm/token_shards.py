"""Write and read binary shards of token ids, pre-shuffled into training order.

Documents are tokenized, concatenated and split into fixed-length sequences. A keyed Feistel permutation maps each
sequence id to a slot, its position in the training order. Shard ``s`` holds the slots from ``s * shard_sequences``
on, as one fixed-size record per sequence with no metadata. A trainer reads sequentially and can seek to any slot.
"""

import hashlib
import json
import math
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, count, groupby, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from fenceline.functions.columns import column
from fenceline.llm.tasks import (
    Batches,
    map_batches,
    get_shuffle_partitions,
    sliced,
    sanitize_text,
)
from fenceline.llm.text import GOLDEN_RATIO, mix_hash
from fenceline.llm.tokens import Vocabulary
from fenceline.sources import files
from fenceline.sources.workspace import (
    Materializer,
    intermediate_tables,
    materialize,
    create_local_df,
)

MANIFEST_FILENAME = "manifest.json"

# Documents are hash-partitioned into runs of about this many bytes of text, each packed into sequences independently.
# Capping the number of runs bounds the lookup table of their first sequence ids; past the cap, runs grow larger.
RUN_BYTES = 2 << 20
_MAX_RUNS = 1 << 18

_FEISTEL_ROUNDS = 6

# Shards are written in this many waves, so each shuffle handles only a fraction of the tokens.
_WRITE_WAVES = 3

_SEQUENCES_DDL = (
    "run int, serial bigint, n_tokens int, ids binary, doc_ids array<bigint>"
)
_INDEX_DDL = (
    "slot bigint, sequence_id bigint, shard bigint, byte_offset bigint, n_tokens int, ids_crc32 bigint, "
    "doc_ids array<bigint>"
)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read a folder of shards, stored in that folder as the manifest."""

    sequences: int
    sequence_length: int
    shard_sequences: int
    id_type: str
    end_id: int
    order_key: int
    vocabulary_sha256: str

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.id_type).itemsize

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)


def format_shard_filename(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def compute_training_slots(
    sequence_ids: np.ndarray, num_sequences: int, key: int
) -> np.ndarray:
    """Map sequence ids to slots using the permutation of ``range(num_sequences)`` selected by ``key``.

    The Feistel network's domain is rounded up to a power of four. Out-of-range results are permuted again until they
    are in range (cycle walking), which terminates because every cycle returns to its starting value.
    """
    half_bits = max(1, ((num_sequences - 1).bit_length() + 1) // 2)
    half_mask = np.uint64((1 << half_bits) - 1)
    round_keys = mix_hash(
        np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64) * GOLDEN_RATIO
        + np.uint64(key % (1 << 64))
    )
    slots = sequence_ids.astype(np.uint64)
    pending = np.arange(len(sequence_ids))
    while len(pending):
        left = slots[pending] >> half_bits
        right = slots[pending] & half_mask
        for round_key in round_keys:
            left, right = right, left ^ mix_hash(right + round_key) & half_mask
        slots[pending] = left << half_bits | right
        pending = pending[slots[pending] >= num_sequences]
    return slots.view(np.int64)


def write_training_shards(
    df: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    key: str = "doc_id",
    text: str = "text",
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    order_key: int = 0,
    run_bytes: int = RUN_BYTES,
) -> DataFrame:
    """Write all documents as token shards to a folder on shared storage, and return an index with one row per sequence.

    The index contains the ``slot``, the pre-shuffle ``sequence_id``, the ``shard`` and ``byte_offset``, the number of
    non-padding tokens ``n_tokens`` and the record's checksum ``ids_crc32``. ``doc_ids`` lists, in order, the integer
    keys of the documents in the sequence, so that any training step can be traced back to its source texts.

    The output depends only on the rows and parameters, not on the cluster or storage layout. The manifest is written
    last, and a folder that already has one raises ``FileExistsError``. An interrupted job can safely be rerun.

    Every document ends with the end token, which also pads the last sequence of each run. A null or empty text yields
    only the end token, and a long text spans multiple sequences. Duplicate rows and rows with a null key are written
    like any other. Other columns are ignored. Empty input produces a manifest with no shards.
    """
    spark = df.sparkSession
    if sequence_length < 1 or shard_sequences < 1:
        raise ValueError("Sequences and shards cannot be empty.")
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, files.join_path(folder, MANIFEST_FILENAME)):
        raise FileExistsError(f"{folder} already holds a complete set of shards.")

    with intermediate_tables(spark) as materialize_temp:
        doc_hash = xxhash64(column(key), sanitize_text(text))
        docs_df = df.select(
            doc_hash, column(key).try_cast("bigint"), sanitize_text(text)
        ).toDF("place", "doc_id", "text")
        sequences_df, num_sequences = _build_numbered_sequences(
            docs_df, vocabulary, sequence_length, run_bytes, materialize_temp
        )
        digest = hashlib.sha256(vocabulary.definition.encode()).hexdigest()
        id_type = vocabulary.id_type().str
        layout = ShardLayout(
            num_sequences,
            sequence_length,
            shard_sequences,
            id_type,
            vocabulary.end_id,
            order_key,
            digest,
        )
        slotted_df = sequences_df.withColumn("slot", _build_slot_column(layout))

        index_df = create_local_df(spark, [], _INDEX_DDL)
        for start_shard, end_shard in pairwise(
            sorted(
                {
                    layout.shards * wave // _WRITE_WAVES
                    for wave in range(_WRITE_WAVES + 1)
                }
            )
        ):
            wave_df = _partition_by_shard_range(
                slotted_df, range(start_shard, end_shard), shard_sequences
            )
            index_df = index_df.union(
                materialize_temp(
                    map_batches(
                        wave_df, partial(_write_shards, folder, layout), _INDEX_DDL
                    )
                )
            )
        files.write_json(
            spark, files.join_path(folder, MANIFEST_FILENAME), asdict(layout)
        )
        return materialize(index_df)


def read_training_shards(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order from ``folder``, an absolute path or URI. Does not require a Spark session."""
    file_system, path = _resolve_filesystem(str(folder))
    with file_system.open_input_stream(
        files.join_path(path, MANIFEST_FILENAME)
    ) as manifest:
        layout = ShardLayout(**json.loads(manifest.read()))
    first_shard, records_to_skip = divmod(
        min(first_slot, layout.sequences), layout.shard_sequences
    )
    for shard in range(first_shard, layout.shards):
        with file_system.open_input_file(
            files.join_path(path, format_shard_filename(shard))
        ) as shard_file:
            shard_file.seek(
                records_to_skip * layout.stride if shard == first_shard else 0
            )
            while record := shard_file.read(layout.stride):
                yield np.frombuffer(record, layout.id_type)


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a folder. Hadoop URIs lack the percent-encoding that Arrow requires."""
    return fs.FileSystem.from_uri(
        folder if folder.startswith("/") else quote(folder, safe=":/@")
    )


def _build_numbered_sequences(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    length: int,
    run_bytes: int,
    materialize_temp: Materializer,
) -> tuple[DataFrame, int]:
    """Return the token sequences with consecutive ``sequence_id`` values, and the total sequence count."""
    spark = docs_df.sparkSession
    corpus_bytes = docs_df.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    num_runs = min(math.ceil(corpus_bytes / run_bytes), _MAX_RUNS)
    partitioned_df = docs_df.withColumn("run", pmod("place", lit(num_runs)).cast("int"))
    partitioned_df = partitioned_df.repartitionById(
        min(num_runs, get_shuffle_partitions(spark)), "run"
    ).sortWithinPartitions("run", "place")
    chunk_fn = partial(_chunk_into_sequences, vocabulary.broadcast(spark), length)
    sequences_df = materialize_temp(
        map_batches(partitioned_df, chunk_fn, _SEQUENCES_DDL), compression="zstd"
    )

    counts_by_run = dict(sorted(sequences_df.groupBy("run").count().collect()))
    run_offsets_df = create_local_df(
        spark,
        zip(counts_by_run, accumulate(counts_by_run.values(), initial=0)),
        "run int, first bigint",
    )
    numbered_df = sequences_df.join(broadcast(run_offsets_df), "run").withColumn(
        "sequence_id", expr("first + serial")
    )
    return numbered_df.drop("run", "first", "serial"), sum(counts_by_run.values())


def _build_slot_column(layout: ShardLayout) -> Column:
    def compute_slots(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(
            compute_training_slots(
                sequence_ids.to_numpy(), layout.sequences, layout.order_key
            )
        )

    # Wrap the UDF in explode() so that a wave's filter does not evaluate it again in a second Python worker.
    return explode(array(arrow_udf(compute_slots, "bigint")("sequence_id")))


def _partition_by_shard_range(
    slotted_df: DataFrame, shard_range: range, shard_sequences: int
) -> DataFrame:
    """Select the sequences in ``shard_range`` and range-partition them on shard boundaries, sorted by slot.

    Slots are consecutive, so the partition bounds can be computed without sampling.
    """
    num_tasks = min(len(shard_range), get_shuffle_partitions(slotted_df.sparkSession))
    relative_shard_expr = f"(slot div {shard_sequences} - {shard_range.start})"
    wave_df = slotted_df.filter(
        f"{relative_shard_expr} BETWEEN 0 AND {len(shard_range) - 1}"
    )
    return wave_df.repartitionById(
        num_tasks,
        expr(f"int({relative_shard_expr} * {num_tasks} div {len(shard_range)})"),
    ).sortWithinPartitions("slot")


def _group_sorted_batches(
    batches: Batches, key_col: str, divisor: int = 1
) -> Iterator[tuple[int, Batches]]:
    """Group sorted batches by ``key_col // divisor``, streaming each group instead of holding it in memory."""

    def split_batches() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            group_ids, starts = np.unique(
                batch[key_col].to_numpy() // divisor, return_index=True
            )
            for group_id, (start, end) in zip(
                group_ids.tolist(), pairwise([*starts, len(batch)]), strict=True
            ):
                yield group_id, batch[start:end]

    return (
        (group_id, (batch for _, batch in pairs))
        for group_id, pairs in groupby(split_batches(), key=lambda pair: pair[0])
    )


def _chunk_into_sequences(shared: Broadcast, length: int, batches: Batches) -> Batches:
    vocabulary = shared.value
    for run_id, run_batches in _group_sorted_batches(batches, "run"):
        buffer = _TokenBuffer(run_id, length, vocabulary.end_id)
        for batch in sliced(run_batches):
            buffer.extend(
                batch["doc_id"].to_pylist(), *vocabulary.encode(batch["text"])
            )
            yield buffer.take(len(buffer.ids) // length * length)
        yield buffer.take(len(buffer.ids))


class _TokenBuffer:
    """Buffer for a run's token ids that are not yet in a sequence, with the key and end offset of each document."""

    def __init__(self, run_id: int, length: int, padding_id: int):
        self.number = run_id
        self.length = length
        self.padding_id = padding_id
        self.serials = count()
        self.ids = np.empty(0, np.uint16)
        self.keys = []
        self.ends = np.empty(0, np.int64)

    def extend(
        self, doc_ids: list[int | None], token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        self.keys += doc_ids
        self.ends = np.concatenate([self.ends, len(self.ids) + offsets[1:]])
        self.ids = np.concatenate([self.ids, token_ids])

    def take(self, num_tokens: int) -> pa.RecordBatch:
        """Remove the first ``num_tokens`` ids and return them as sequences, padding the last one if needed."""
        starts = np.arange(0, num_tokens, self.length)
        stops = np.minimum(starts + self.length, num_tokens)
        padded_ids = np.pad(
            self.ids[:num_tokens],
            (0, -num_tokens % self.length),
            constant_values=self.padding_id,
        )
        doc_ranges = zip(
            self.ends.searchsorted(starts, "right"),
            self.ends.searchsorted(stops),
            strict=True,
        )
        sequences = pa.record_batch(
            {
                "run": np.full(len(starts), self.number, np.int32),
                "serial": np.fromiter(self.serials, np.int64, len(starts)),
                "n_tokens": (stops - starts).astype(np.int32),
                "ids": pa.array(
                    [
                        sequence.tobytes()
                        for sequence in padded_ids.reshape(-1, self.length)
                    ],
                    pa.binary(),
                ),
                "doc_ids": pa.array(
                    [self.keys[first : last + 1] for first, last in doc_ranges],
                    pa.list_(pa.int64()),
                ),
            }
        )
        num_consumed_docs = self.ends.searchsorted(num_tokens, "right")
        self.ids, self.keys, self.ends = (
            self.ids[num_tokens:],
            self.keys[num_consumed_docs:],
            self.ends[num_consumed_docs:] - num_tokens,
        )
        return sequences


def _write_shards(folder: str, layout: ShardLayout, batches: Batches) -> Batches:
    """Write shard files and yield their index rows.

    Each shard is written to a temporary file and renamed once complete, so a task can safely fail or run twice.
    """
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    for shard, shard_batches in _group_sorted_batches(
        batches, "slot", layout.shard_sequences
    ):
        temp_path = files.join_path(
            path, f".{format_shard_filename(shard)}.{uuid.uuid4().hex}.draft"
        )
        with file_system.open_output_stream(temp_path, compression=None) as output:
            for batch in shard_batches:
                records = batch["ids"].to_pylist()
                output.write(b"".join(records))
                yield pa.record_batch(
                    {
                        "slot": batch["slot"],
                        "sequence_id": batch["sequence_id"],
                        "shard": np.full(len(batch), shard),
                        "byte_offset": batch["slot"].to_numpy()
                        % layout.shard_sequences
                        * layout.stride,
                        "n_tokens": batch["n_tokens"],
                        "ids_crc32": np.fromiter(map(zlib.crc32, records), np.int64),
                        "doc_ids": batch["doc_ids"],
                    }
                )
        file_system.move(temp_path, files.join_path(path, format_shard_filename(shard)))
