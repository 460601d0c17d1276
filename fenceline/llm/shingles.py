"""Represent documents as sets of word shingles, sorted by ascending corpus frequency.

A table of all shingles is several times the size of the corpus, too large to broadcast or join cheaply.
Instead, documents are partitioned into chunks and shingle hashes into buckets. Each chunk emits one packed list
of partial counts per bucket; each bucket sums them and returns the totals for shingles that occur more than once.
Even a shingle that appears in every document therefore costs only one entry per chunk.
"""

import hashlib
import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod

from fenceline.llm.tasks import (
    SLICE_BYTES,
    ship_library,
    get_shuffle_partitions,
    slice_by_bytes,
)
from fenceline.llm.text import (
    GOLDEN_RATIO,
    Texts,
    distinct,
    mix_hash,
    lengths_to_offsets,
    lengths_to_segment_ids,
    lookup_indices,
    ranges,
)

CHUNK_BYTES = 4 << 20

# A shingle is encoded as its hash with the top byte replaced by its log-scaled frequency, so that
# rare shingles sort first. Level 0 means the shingle occurs only once.
_HASH_BITS = 56
_LEVELS_PER_DOUBLING = 2.5

_COUNTS_DDL = "chunk int, bucket int, keys binary, counts binary"
_SETS_DDL = "doc_id bigint, size bigint, fingerprint binary, recurring array<bigint>"


def hash_shingles(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every ``width``-word shingle after ASCII lowercasing, and each text's offset into the hashes.

    A text shorter than ``width`` words yields one shingle, or none if it has no words.
    """
    words = Texts.of(pc.ascii_lower(texts)).words()
    # Zero-pad between texts so that a short text's shingle does not overlap the next text.
    text_starts = words.offsets[:-1] + width * np.arange(len(texts))
    padded_hashes = np.zeros(len(words.hashes) + width * (len(texts) + 1), np.uint64)
    padded_hashes[ranges(text_starts, words.counts)] = words.hashes
    hashes = np.zeros(len(padded_hashes) - width, np.uint64)
    for i in range(width):
        hashes *= GOLDEN_RATIO
        hashes += padded_hashes[i : i - width]
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return mix_hash(hashes[ranges(text_starts, counts)]), lengths_to_offsets(counts)


def build_shingle_sets(
    docs_df: DataFrame,
    width: int,
    min_recurring_fraction: float,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Compute the shingle set ``size``, ``fingerprint`` and ``recurring`` shingles for each (``doc_id``, ``text``) row.

    Equal sets have equal fingerprints; an empty set has a null fingerprint. Shingles that occur only once in the
    corpus sort first in every set and can never match, so ``recurring`` holds only the rest, in sorted order.
    It is null if they make up less than ``min_recurring_fraction`` of the set.
    """
    spark = docs_df.sparkSession
    ship_library(spark)
    corpus_bytes = docs_df.agg(F.sum(octet_length("text") + 64)).first()[0] or 0
    num_tasks = min(1 + corpus_bytes // SLICE_BYTES, get_shuffle_partitions(spark))
    num_chunks = num_tasks * (1 + corpus_bytes // (num_tasks * chunk_bytes))
    counter = _ShingleCounter(width, num_chunks, min_recurring_fraction)

    def repartition_and_group(df: DataFrame, id_col: str) -> GroupedData:
        """Spread chunks or buckets evenly across tasks. Hash partitioning would be skewed with so few keys."""
        return df.repartitionById(num_tasks, id_col).groupBy(id_col)

    def group_docs_by_chunk() -> GroupedData:
        return repartition_and_group(
            docs_df.withColumn(
                "chunk", pmod(F.hash("doc_id", "text"), lit(num_chunks))
            ),
            "chunk",
        )

    counts_df = group_docs_by_chunk().applyInArrow(
        lambda chunk: counter.count(chunk), _COUNTS_DDL
    )
    totals_df = repartition_and_group(counts_df, "bucket").applyInArrow(
        _sum_bucket_counts, _COUNTS_DDL
    )
    cogrouped = group_docs_by_chunk().cogroup(repartition_and_group(totals_df, "chunk"))
    return cogrouped.applyInArrow(
        lambda chunk, totals: counter.order(chunk, totals), _SETS_DDL
    )


@dataclass(frozen=True)
class _ShingleCounter:
    """Count and sort the shingles of one chunk. Counts are keyed by bucket plus 32 more bits of the shingle's hash.

    The few shingles whose keys collide get the sum of their counts. This changes their sort position,
    but consistently across all documents.
    """

    width: int
    buckets: int
    least_recurring: float

    def count(self, chunk: pa.Table) -> pa.Table:
        counter_keys, counts = np.unique(
            self._counters(self._shingles(chunk)[0]), return_counts=True
        )
        buckets, sizes = np.unique(counter_keys >> 32, return_counts=True)
        return _serialize_counts(
            np.full(len(buckets), chunk["chunk"][0].as_py()),
            buckets,
            sizes,
            counter_keys,
            counts,
        )

    def order(self, chunk: pa.Table, totals: pa.Table) -> pa.Table:
        sizes, keys, counts = _deserialize_counts(totals)
        counter_keys = (
            np.repeat(totals["bucket"].to_numpy().astype(np.uint64), sizes) << 32 | keys
        )
        frequency_levels = np.append(
            np.ceil(_LEVELS_PER_DOUBLING * np.log2(counts)), 0
        ).astype(np.uint64)
        hashes, offsets = self._shingles(chunk)
        shingle_levels = frequency_levels[
            lookup_indices(self._counters(hashes), counter_keys)
        ]
        shingles = (shingle_levels << _HASH_BITS | hashes >> 64 - _HASH_BITS).view(
            np.int64
        )

        shingle_sets = [
            distinct(shingles[start:end]) for start, end in pairwise(offsets)
        ]
        return pa.table(
            {
                "doc_id": chunk["doc_id"],
                "size": pa.array(map(len, shingle_sets), pa.int64()),
                "fingerprint": pa.array(
                    map(_compute_fingerprint, shingle_sets), pa.binary()
                ),
                "recurring": pa.array(
                    map(self._recurring, shingle_sets), pa.list_(pa.int64())
                ),
            }
        )

    def _shingles(self, chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        hashes, offsets = zip(
            *(
                hash_shingles(chunk["text"][row_slice], self.width)
                for row_slice in slice_by_bytes(chunk["text"])
            )
        )
        return np.concatenate(hashes), lengths_to_offsets(
            np.concatenate([np.diff(slice_offsets) for slice_offsets in offsets])
        )

    def _counters(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) * np.uint64(
            self.buckets
        ) >> 32 << 32 | hashes & 0xFFFFFFFF

    def _recurring(self, shingles: np.ndarray) -> np.ndarray | None:
        recurring = shingles[shingles.searchsorted(1 << _HASH_BITS) :]
        return (
            recurring
            if len(recurring)
            >= max(1, math.floor(self.least_recurring * len(shingles)))
            else None
        )


def _compute_fingerprint(shingles: np.ndarray) -> bytes | None:
    return hashlib.sha256(shingles).digest()[:16] if len(shingles) else None


def _sum_bucket_counts(bucket: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts and return, per chunk, the totals of its shingles that occur more than once."""
    sizes, keys, counts = _deserialize_counts(bucket)
    sorted_key_index_pairs = np.sort(keys << 32 | np.arange(len(keys), dtype=np.uint64))
    sort_order = (sorted_key_index_pairs & 0xFFFFFFFF).view(np.int64)
    group_ids = np.cumsum(
        np.diff(sorted_key_index_pairs >> 32, prepend=np.uint64(0)) != 0
    )
    totals = np.empty(len(keys))
    totals[sort_order] = np.bincount(group_ids, counts[sort_order])[group_ids]
    is_recurring = totals > 1
    sizes = np.bincount(
        lengths_to_segment_ids(sizes)[is_recurring], minlength=len(sizes)
    )
    chunk_totals = _serialize_counts(
        bucket["chunk"].to_numpy(),
        bucket["bucket"].to_numpy(),
        sizes,
        keys[is_recurring],
        totals[is_recurring],
    )
    return chunk_totals.filter(sizes > 0)


def _serialize_counts(
    chunks: np.ndarray,
    buckets: np.ndarray,
    sizes: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    offsets = pa.py_buffer((4 * lengths_to_offsets(sizes)).astype(np.int32))
    binary_columns = {
        name: pa.Array.from_buffers(
            pa.binary(), len(sizes), [None, offsets, pa.py_buffer(values)]
        )
        for name, values in {
            "keys": keys.astype("<u4"),
            "counts": counts.astype("<f4"),
        }.items()
    }
    return pa.table(
        {
            "chunk": chunks.astype(np.int32),
            "bucket": buckets.astype(np.int32),
            **binary_columns,
        }
    )


def _deserialize_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, counts = (b"".join(table[name].to_pylist()) for name in ("keys", "counts"))
    sizes = pc.binary_length(table["keys"]).to_numpy() // 4
    return (
        sizes,
        np.frombuffer(keys, "<u4").astype(np.uint64),
        np.frombuffer(counts, "<f4"),
    )
