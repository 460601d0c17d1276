"""Detect documents that contain a benchmark item, either verbatim or paraphrased.

Latent semantic retrieval (:mod:`fenceline.llm.passage_index`) finds candidate passages. The text around each one is
aligned with the item by word-level longest common subsequence (LCS) and searched for the item's answer. Case,
punctuation and whitespace are ignored. To support any size, the benchmark is split into partitions, each with its own
latent space. Partitions that fit in one broadcast share the same four passes over the corpus.

A passage containing 13 consecutive words of an item, or the whole of a shorter item, is always a candidate.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, struct, xxhash64

from fenceline.functions.columns import column
from fenceline.llm.passage_index import (
    EXACT_MATCH_NGRAM_SIZE,
    PASSAGE_STRIDE,
    PassageIndex,
    fit_passage_indexes,
    estimate_index_bytes,
    compute_word_lengths,
    tokenize_words,
)
from fenceline.llm.tasks import apply_text_model, sanitize_text
from fenceline.llm.text import TokenizedBatch
from fenceline.sources.workspace import (
    intermediate_tables,
    materialize,
    create_local_df,
)

# Target text size of one benchmark partition, and size limit for the indexes in one broadcast.
PART_BYTES, BROADCAST_BYTES = 256 << 10, 64 << 20

# A passage is a candidate if it reaches this fraction of the cosine similarity of an exact copy of the item.
CANDIDATE_SHARE = 0.3

# A candidate matches if the LCS within a window of twice the item's length covers this fraction of the item. The lower
# threshold applies if the answer is present. A shared n-gram of EXACT_MATCH_NGRAM_SIZE words is also a match.
SUBSEQUENCE_SHARE, SHARE_WITH_ANSWER = 0.6, 0.4

# An LCS below LEAST_COMMON_WORDS may be coincidental, so shorter items must match in full.
# Items below LEAST_ITEM_WORDS are ignored.
LEAST_COMMON_WORDS, LEAST_ITEM_WORDS = 8, 5

# Number of trailing words used as the answer for an item that has none.
CLOSING_WORDS = 4

_OVERLAP = pa.struct(
    {
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "lcs_share": pa.float64(),
        "has_answer": pa.bool_(),
    }
)
_OVERLAPS = pa.struct({"overlaps": pa.list_(_OVERLAP)})
_OVERLAPS_DDL = "doc_id bigint, text_key bigint, item_id bigint, cosine double, lcs_share double, has_answer boolean"


class Match(NamedTuple):
    lcs_share: float
    has_answer: bool


@dataclass(frozen=True)
class BenchmarkItem:
    """A benchmark item, with its text and answer stored as word hashes."""

    key: int | None
    words: list[int]
    answer: list[int]

    @cached_property
    def _places(self) -> dict[int, int]:
        position_masks = defaultdict(int)
        for position, word in enumerate(self.words):
            position_masks[word] |= 1 << position
        return dict(position_masks)

    def common_subsequence(self, words: Sequence[int]) -> int:
        """Return the LCS length, computed with the bit-parallel recurrence of Allison and Dix."""
        unmatched = full_mask = (1 << len(self.words)) - 1
        for position_mask in filter(None, map(self._places.get, words)):
            matched = unmatched & position_mask
            unmatched = (unmatched + matched | unmatched - matched) & full_mask
        return len(self.words) - unmatched.bit_count()

    def matches(self, words: np.ndarray, first: int, end: int) -> Iterator[Match]:
        """Yield a match for each sliding window that contains the item and overlaps ``words[first:end]``."""
        length = len(self.words)
        stride = len(self.words) // 2
        for start in range(
            max(0, first - 2 * length + stride) // stride * stride,
            min(end, len(words)),
            stride,
        ):
            window = words[start : start + 2 * length].tolist()
            lcs_length = self.common_subsequence(window)
            if lcs_length < min(length, LEAST_COMMON_WORDS):
                continue
            answer_window = words[
                start : start + 3 * length + len(self.answer)
            ].tolist()
            has_answer = tuple(self.answer) in _iter_ngrams(
                answer_window, len(self.answer)
            )
            is_fuzzy_match = lcs_length >= length * (
                SHARE_WITH_ANSWER if has_answer else SUBSEQUENCE_SHARE
            )
            if is_fuzzy_match or not set(
                _iter_ngrams(self.words, EXACT_MATCH_NGRAM_SIZE)
            ).isdisjoint(_iter_ngrams(window, EXACT_MATCH_NGRAM_SIZE)):
                yield Match(lcs_length / length, has_answer)


def _iter_ngrams(words: Sequence[int], length: int) -> Iterator[tuple[int, ...]]:
    return zip(*(words[offset:] for offset in range(length)), strict=False)


@dataclass(frozen=True)
class _BenchmarkMatcher:
    """Matches texts against one indexed benchmark partition."""

    index: PassageIndex
    items: Sequence[BenchmarkItem]

    def overlaps(self, batch: TokenizedBatch) -> Iterator[tuple[int, tuple]]:
        """Yield ``(text index, overlap)`` for each benchmark item found in a text of the batch."""
        hits = self.index.candidates(batch, CANDIDATE_SHARE)
        passages = defaultdict(list)
        for text_idx, item, *passage in zip(
            hits.texts, hits.items, hits.starts, hits.cosines, strict=True
        ):
            passages[text_idx, item].append(passage)

        for (text_idx, item_idx), candidates in passages.items():
            item, doc_words = (
                self.items[item_idx],
                batch.hashes[batch.offsets[text_idx] : batch.offsets[text_idx + 1]],
            )
            starts, cosines = zip(*candidates, strict=True)
            matches = [
                match
                for span in _merge_passage_spans(starts)
                for match in item.matches(doc_words, *span)
            ]
            if matches:
                yield text_idx, (item.key, float(max(cosines)), *max(matches))


def _find_batch_overlaps(
    screens: Sequence[_BenchmarkMatcher], texts: pa.Array
) -> list[list[list[tuple]]]:
    batch = tokenize_words(texts)
    overlaps = [[] for _ in range(len(texts))]
    for matcher in screens:
        for text_idx, overlap in matcher.overlaps(batch):
            overlaps[text_idx].append(overlap)
    return [overlaps]


def _merge_passage_spans(starts: Sequence[int]) -> list[list[int]]:
    """Merge overlapping or adjacent passages into ``[start, end]`` word spans. ``starts`` must be ascending."""
    spans = []
    for start in map(int, starts):
        if not spans or start > spans[-1][1]:
            spans.append([start, start])
        spans[-1][1] = start + 2 * PASSAGE_STRIDE
    return spans


def find_overlaps(
    df: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    answer: str | None = None,
    part_bytes: int = PART_BYTES,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return one row for each pair of a ``df`` row and a benchmark item it contains.

    ``benchmark`` needs ``item_id``, ``text`` and, if specified, the ``answer`` column. The output has ``doc_id``
    (the integer key), ``text_key`` (a hash of the text), ``item_id``, ``cosine`` (latent similarity), ``lcs_share``
    (the fraction of the item's words matched in order) and ``has_answer``. Every passage of every document is used
    to fit the latent space and is searched.

    Null and empty texts never match, nor do items shorter than five words. Duplicate documents each produce their
    own rows, while benchmark items are deduplicated. Null keys are preserved. Other columns are ignored, and an
    empty input or benchmark produces no rows.

    Chinese and Japanese are compared character by character, with nine consecutive characters counting as five words.
    """
    spark = df.sparkSession
    docs = df.select(
        column(key).cast("bigint").alias("doc_id"), sanitize_text(text).alias("text")
    )
    overlap_dfs = [create_local_df(spark, [], _OVERLAPS_DDL)]
    with intermediate_tables(spark) as store:
        corpus = docs.select("text")
        num_docs = corpus.count()
        for partitions in _group_for_broadcast(
            _partition_benchmark(benchmark, answer, part_bytes), broadcast_bytes
        ):
            indexes = fit_passage_indexes(
                corpus, num_docs, [part.texts for part in partitions]
            )
            matchers = [
                _BenchmarkMatcher(index, part.items)
                for index, part in zip(indexes, partitions, strict=True)
            ]
            overlaps = apply_text_model(
                docs, "text", matchers, _find_batch_overlaps, _OVERLAPS
            )["overlaps"]
            annotated_df = docs.select(
                "doc_id", xxhash64("text").alias("text_key"), overlaps.alias("overlaps")
            )
            exploded_df = annotated_df.selectExpr(
                "doc_id", "text_key", "inline_outer(overlaps)"
            )
            overlap_dfs.append(store(exploded_df.filter("cosine IS NOT NULL")))
        return materialize(reduce(DataFrame.union, overlap_dfs))


def drop_contaminated(
    df: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    answer: str | None = None,
) -> DataFrame:
    """Drop rows in which :func:`find_overlaps` finds a benchmark item, preserving all columns."""
    matched_df = find_overlaps(df, benchmark, key, text, answer).select(
        struct("doc_id", "text_key").alias("identity")
    )
    join_key = struct(
        column(key).cast("bigint").alias("doc_id"),
        xxhash64(sanitize_text(text)).alias("text_key"),
    )
    keyed_df = df.select(join_key.alias("identity"), struct("*").alias("row"))
    return keyed_df.join(matched_df, "identity", "left_anti").select("row.*")


class _BenchmarkPartition(NamedTuple):
    texts: pa.Array
    items: list[BenchmarkItem]


def _group_for_broadcast(
    partitions: Iterable[_BenchmarkPartition], broadcast_bytes: int
) -> Iterator[list[_BenchmarkPartition]]:
    """Group partitions so their indexes fit in ``broadcast_bytes``. An oversized partition gets its own group."""
    group, group_bytes = [], 0
    for partition in partitions:
        index_bytes = estimate_index_bytes(partition.texts)
        if group and group_bytes + index_bytes > broadcast_bytes:
            yield group
            group, group_bytes = [], 0
        group.append(partition)
        group_bytes += index_bytes
    if group:
        yield group


def _partition_benchmark(
    benchmark: DataFrame, answer: str | None, part_bytes: int
) -> Iterator[_BenchmarkPartition]:
    """Hash-partition the items into about ``part_bytes`` per partition and collect one partition at a time."""
    answer_col = sanitize_text(answer) if answer else lit("")
    items_df = benchmark.select(
        col("item_id").cast("bigint"),
        sanitize_text("text").alias("text"),
        answer_col.alias("answer"),
    )
    items_df = items_df.distinct()
    total_bytes = (
        items_df.agg(F.sum(octet_length("text") + octet_length("answer") + 8)).first()[
            0
        ]
        or 0
    )
    num_partitions = math.ceil(total_bytes / part_bytes)
    for partition_id in range(num_partitions):
        table = (
            items_df.filter(pmod(xxhash64("*"), lit(num_partitions)) == partition_id)
            .toArrow()
            .sort_by("text")
        )
        table = table.filter(compute_word_lengths(table["text"]) >= LEAST_ITEM_WORDS)
        if len(table):
            rows = zip(
                table["item_id"].to_pylist(),
                _hash_words(table["text"]),
                _hash_words(table["answer"]),
            )
            items = [
                BenchmarkItem(key, words, answer_words or words[-CLOSING_WORDS:])
                for key, words, answer_words in rows
            ]
            yield _BenchmarkPartition(table["text"].combine_chunks(), items)


def _hash_words(texts: pa.ChunkedArray) -> list[list[int]]:
    batch = tokenize_words(texts)
    return [hashes.tolist() for hashes in np.split(batch.hashes, batch.offsets[1:-1])]
