"""Find corpus passages that are similar to passages of benchmark items, using latent semantic analysis.

Texts are split into 64-word passages with 50% overlap. The vocabulary is limited to the words in the items, since
no other word can contribute to a dot product with an item. Terms are weighted by inverse document frequency (IDF)
over the whole corpus. The latent axes come from a randomised SVD of the item and document passages combined.

A short quotation from a long item has little effect on latent similarity, so item n-grams are also matched by hash.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fenceline.llm.latent import compute_idf, fit_multiple_svds
from fenceline.llm.text import (
    GOLDEN_RATIO,
    Texts,
    TokenizedBatch,
    distinct,
    lengths_to_offsets,
    lengths_to_segment_ids,
    lookup_indices,
    ranges,
)
from fenceline.operators.joins import estimate_size_bytes
from fenceline.sources.workspace import create_local_df

PASSAGE_STRIDE = 32
SVD_RANK = 128

# An exact match is this many consecutive words of an item, or the whole item if it is shorter.
EXACT_MATCH_NGRAM_SIZE = 13

# Total weight of the corpus documents in the SVD, as a fraction of the total weight of the items.
_CORPUS_WEIGHT = 0.25
_BLOCK_PASSAGES, _SVD_BLOCK_PASSAGES = 256, 4096
_BYTES_PER_NGRAM = 24

# Each SVD task emits one vector per term regardless of its input size, so scale task input with the term count.
_TASK_BYTES_PER_TERM = 16 << 10
_MOST_WAVES = 10_000
_ALL_PARTITIONS = -1


def tokenize_words(texts: pa.Array) -> TokenizedBatch:
    """Split texts into lowercase alphanumeric words. Each Chinese or Japanese character is a separate word."""
    return Texts.lower_case(texts).letters().spaced_out().words()


def compute_word_lengths(texts: pa.Array) -> np.ndarray:
    """Return each text's effective word count.

    In a clause written without spaces, each character after the first counts as half a word.
    """
    letters = Texts.lower_case(texts).letters()
    return (letters.words().counts + letters.spaced_out().words().counts) / 2


@dataclass(frozen=True)
class CandidatePairs:
    """(Passage, item) pairs with their latent cosine similarity. Passages are keyed by text index and word offset."""

    texts: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    cosines: np.ndarray


class _Passages:
    """Overlapping passages of a batch of texts, each made of two adjacent halves. Terms are deduplicated per half."""

    def __init__(self, words: TokenizedBatch, vocabulary: np.ndarray):
        half_counts = np.maximum(2, -(-words.counts // PASSAGE_STRIDE))
        half_offsets = lengths_to_offsets(half_counts)[:-1]
        terms = np.full((half_counts.sum(), PASSAGE_STRIDE), len(vocabulary), np.int32)
        terms.ravel()[ranges(PASSAGE_STRIDE * half_offsets, words.counts)] = (
            lookup_indices(words.hashes, vocabulary)
        )
        terms.sort(axis=1)
        terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = len(vocabulary)
        self.terms = terms
        self.firsts = ranges(half_offsets, half_counts - 1)
        self.texts = lengths_to_segment_ids(half_counts - 1)
        self.starts = PASSAGE_STRIDE * ranges(0, half_counts - 1)
        self.words = words
        self.offsets = lengths_to_offsets(half_counts - 1)

    def holding(
        self, positions: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions whose n-gram of ``length`` words fits in one text, and a passage containing each."""
        text_ids = self.words.offsets.searchsorted(positions, "right") - 1
        half_idx = (positions - self.words.offsets[text_ids]) // PASSAGE_STRIDE
        in_bounds = positions + length <= self.words.offsets[text_ids + 1]
        return (
            positions[in_bounds],
            np.minimum(
                self.offsets[text_ids] + half_idx, self.offsets[text_ids + 1] - 1
            )[in_bounds],
        )

    def blocks(
        self, size: int = _BLOCK_PASSAGES, within: slice = slice(None)
    ) -> Iterator[slice]:
        start, stop, _ = within.indices(len(self.firsts))
        return (
            slice(block_start, min(block_start + size, stop))
            for block_start in range(start, stop, size)
        )

    def vectors(self, block: slice, term_vectors: np.ndarray) -> np.ndarray:
        first_halves = self.firsts[block]
        terms = self.terms[first_halves[0] : first_halves[-1] + 2]
        half_vectors = np.zeros((len(terms), term_vectors.shape[1]), np.float32)
        for term_ids in terms.T:
            half_vectors += term_vectors.take(term_ids, axis=0)
        return (
            half_vectors[first_halves - first_halves[0]]
            + half_vectors[first_halves - first_halves[0] + 1]
        )

    def sums_by_term(
        self, block: slice, vectors: np.ndarray, num_terms: int
    ) -> np.ndarray:
        """Sum passage vectors by term, once per half containing the term. This is the transpose of :meth:`vectors`."""
        first_halves = self.firsts[block]
        terms = self.terms[first_halves[0] : first_halves[-1] + 2]
        half_vectors = np.zeros((len(terms), vectors.shape[1]), np.float32)
        half_vectors[first_halves - first_halves[0]] = vectors
        half_vectors[first_halves - first_halves[0] + 1] += vectors
        postings = (
            terms.astype(np.min_scalar_type(num_terms)).argsort(
                axis=None, kind="stable"
            )
            // PASSAGE_STRIDE
        )
        counts = np.bincount(terms.ravel(), minlength=num_terms)[:num_terms]
        offsets = lengths_to_offsets(counts)
        sums = np.zeros((num_terms, vectors.shape[1]), np.float32)
        for count in distinct(counts[counts > 0]):
            term_ids = np.flatnonzero(counts == count)
            sums[term_ids] = half_vectors.take(
                postings[np.arange(count)[:, None] + offsets[term_ids]], axis=0
            ).sum(axis=0)
        return sums

    def lengths(self, block: slice, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF row. A term that occurs in both halves counts twice."""
        first_halves = self.firsts[block]
        terms = np.sort(
            np.hstack([self.terms[first_halves], self.terms[first_halves + 1]]), axis=1
        )
        squared_idf = np.pad(idf**2, (0, 1)).take(terms)
        return np.sqrt(
            squared_idf.sum(axis=1)
            + 2 * (squared_idf[:, 1:] * (terms[:, 1:] == terms[:, :-1])).sum(axis=1)
        )


@dataclass(frozen=True)
class _TfIdf:
    """The scaled TF-IDF matrix of a block of passages. It is very sparse, so it is multiplied but never materialized."""

    passages: _Passages
    block: slice
    idf: np.ndarray
    scales: np.ndarray
    transposed: bool = False

    @property
    def T(self) -> "_TfIdf":
        return replace(self, transposed=not self.transposed)

    def __matmul__(self, other: np.ndarray) -> np.ndarray:
        passages = self.passages
        scales = self.scales[:, None]
        if self.transposed:
            return (
                passages.sums_by_term(self.block, other * scales, len(self.idf))
                * self.idf[:, None]
            )
        term_vectors = _build_term_vectors(other, self.idf)
        return (
            np.concatenate(
                [
                    passages.vectors(block, term_vectors)
                    for block in passages.blocks(within=self.block)
                ]
            )
            * scales
        )


def _build_term_vectors(axes: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return np.pad(axes * idf[:, None], [(0, 1), (0, 0)])


def _hash_ngrams(words: TokenizedBatch, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` words at each position, including n-grams that cross text boundaries."""
    hashes = np.zeros(max(0, len(words.hashes) - length + 1), np.uint64)
    for offset in range(length):
        hashes *= GOLDEN_RATIO
        hashes += words.hashes[offset : offset + len(hashes)]
    return hashes


class _NgramIndex:
    """An inverted index from distinct item n-grams of one length to the item passages that contain them."""

    def __init__(self, item_passages: _Passages, positions: np.ndarray, length: int):
        positions, passage_ids = item_passages.holding(positions, length)
        pairs = np.unique(
            np.stack(
                [
                    _hash_ngrams(item_passages.words, length)[positions],
                    passage_ids.astype(np.uint64),
                ]
            ),
            axis=1,
        )
        self.hashes, counts = np.unique(pairs[0], return_counts=True)
        self.length = length
        self.offsets = lengths_to_offsets(counts)
        self.holders = pairs[1].astype(np.int64)

    def found_in(self, passages: _Passages) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each block, yield the (block row, item passage) pairs that share an n-gram."""
        ngram_ids = lookup_indices(
            _hash_ngrams(passages.words, self.length), self.hashes
        )
        positions, passage_ids = passages.holding(
            np.flatnonzero(ngram_ids < len(self.hashes)), self.length
        )
        for block in passages.blocks():
            hits = slice(*passage_ids.searchsorted([block.start, block.stop]))
            matched_ids = ngram_ids[positions[hits]]
            counts = self.offsets[matched_ids + 1] - self.offsets[matched_ids]
            yield np.repeat(passage_ids[hits] - block.start, counts), self.holders[
                ranges(self.offsets[matched_ids], counts)
            ]


def _build_ngram_indexes(item_passages: _Passages) -> list[_NgramIndex]:
    lengths = np.repeat(
        np.minimum(item_passages.words.counts, EXACT_MATCH_NGRAM_SIZE),
        item_passages.words.counts,
    )
    return [
        _NgramIndex(item_passages, np.flatnonzero(lengths == length), length)
        for length in distinct(lengths).tolist()
    ]


@dataclass(frozen=True)
class PassageIndex:
    """Latent vectors for each term and each item passage. Out-of-vocabulary words map to the zero vector."""

    vocabulary: np.ndarray
    term_vectors: np.ndarray
    item_vectors: np.ndarray
    items: np.ndarray
    runs: Sequence[_NgramIndex]

    def candidates(self, words: TokenizedBatch, min_ratio: float) -> CandidatePairs:
        """Compare every passage with every item passage and return the candidate pairs.

        A copy of a short item surrounded by other words has a lower cosine than a copy of a long item: its expected
        cosine is the ratio of the two vector norms. A pair is a candidate if its cosine exceeds ``min_ratio`` times
        that value. It is also a candidate, regardless of cosine, if the passage contains ``EXACT_MATCH_NGRAM_SIZE``
        consecutive words of the item, or the whole item if it is shorter.
        """
        passages = _Passages(words, self.vocabulary)
        results = []
        item_norms = np.linalg.norm(self.item_vectors, axis=1)
        for block, *exact_matches in zip(
            passages.blocks(),
            *(index.found_in(passages) for index in self.runs),
            strict=True,
        ):
            vectors = passages.vectors(block, self.term_vectors)
            dot_products = vectors @ self.item_vectors.T
            is_candidate = dot_products > min_ratio * item_norms**2
            for pairs in exact_matches:
                is_candidate[pairs] = True
            row, column = np.divmod(np.flatnonzero(is_candidate), len(item_norms))
            norms = np.linalg.norm(vectors[row], axis=1)
            cosines = (
                dot_products[row, column]
                / np.maximum(norms, 1e-20)
                / np.maximum(item_norms[column], 1e-20)
            )
            results.append(
                (
                    passages.texts[block][row],
                    passages.starts[block][row],
                    self.items[column],
                    cosines,
                )
            )
        return CandidatePairs(*map(np.concatenate, zip(*results, strict=True)))


def estimate_index_bytes(items: pa.Array, rank: int = SVD_RANK) -> int:
    """Return an upper bound on the size in bytes of the vectors and n-grams in an index of ``items``."""
    words = tokenize_words(items)
    num_vectors = (
        len(distinct(words.hashes))
        + 1
        + len(words.hashes) // PASSAGE_STRIDE
        + len(items)
    )
    return 4 * rank * num_vectors + _BYTES_PER_NGRAM * len(words.hashes)


def fit_passage_indexes(
    corpus: DataFrame, documents: int, parts: Sequence[pa.Array], rank: int = SVD_RANK
) -> list[PassageIndex]:
    """Build one index per partition of item texts in ``parts``. The texts must contain at least one word.

    ``corpus`` is a DataFrame with a ``text`` column, and ``documents`` is its row count. Each partition gets its own
    latent axes. All partitions share one pass over the corpus for the IDF and two for the SVD.
    """
    spark = corpus.sparkSession
    item_words = [tokenize_words(items) for items in parts]
    vocabularies = [distinct(words.hashes) for words in item_words]
    terms = distinct(np.concatenate(vocabularies))
    vocab_sizes = list(map(len, vocabularies))
    idf = compute_idf(corpus, partial(_extract_terms, terms), len(terms))
    passages = list(map(_Passages, item_words, vocabularies))
    weightings = [
        _TermWeighting(
            vocabulary,
            idf[terms.searchsorted(vocabulary)],
            _CORPUS_WEIGHT * len(item_passages.texts) / max(documents, 1),
        )
        for vocabulary, item_passages in zip(vocabularies, passages, strict=True)
    ]

    item_rows = [
        (text, part_id)
        for part_id, texts in enumerate(parts)
        for text in texts.to_pylist()
    ]
    texts_df = _coalesce_by_size(
        corpus, _TASK_BYTES_PER_TERM * sum(vocab_sizes)
    ).withColumn("part", lit(_ALL_PARTITIONS))
    texts_df = texts_df.union(
        create_local_df(spark, item_rows, "text string, part int").coalesce(1)
    )
    axes = fit_multiple_svds(
        texts_df, partial(_build_tf_idf_rows, weightings), vocab_sizes, rank
    )
    return list(map(_build_passage_index, passages, weightings, axes))


@dataclass(frozen=True)
class _TermWeighting:
    """The vocabulary of one item partition, with the term weights and per-document weight used in its SVD."""

    vocabulary: np.ndarray
    idf: np.ndarray
    document_weight: float


def _coalesce_by_size(df: DataFrame, task_bytes: int) -> DataFrame:
    """Coalesce small partitions, without a shuffle, into full waves of tasks that read up to ``task_bytes`` each."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(
        num_cores
        * min(1 + estimate_size_bytes(df) // (num_cores * task_bytes), _MOST_WAVES)
    )


def _build_passage_index(
    passages: _Passages, weighting: _TermWeighting, axes: np.ndarray
) -> PassageIndex:
    term_vectors = _build_term_vectors(axes, weighting.idf)
    item_vectors = np.concatenate(
        [passages.vectors(block, term_vectors) for block in passages.blocks()]
    )
    return PassageIndex(
        weighting.vocabulary,
        term_vectors,
        item_vectors,
        passages.texts,
        _build_ngram_indexes(passages),
    )


def _extract_terms(
    vocabulary: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    words = tokenize_words(texts)
    terms = lookup_indices(words.hashes, vocabulary)
    in_vocab_idx = np.flatnonzero(terms < len(vocabulary))
    return lengths_to_segment_ids(words.counts)[in_vocab_idx], terms[in_vocab_idx]


def _build_tf_idf_rows(
    weightings: Sequence[_TermWeighting], batch: pa.RecordBatch
) -> Iterator[tuple[int, _TfIdf]]:
    """Yield weighted TF-IDF blocks for each item partition.

    A document's weight is split evenly across its passages. An item passage has weight 1 in its own partition and 0
    in all others.
    """
    words = tokenize_words(batch["text"])
    part_ids = batch["part"].to_numpy()
    for part_id, weighting in enumerate(weightings):
        passages = _Passages(words, weighting.vocabulary)
        weights = np.where(
            part_ids == _ALL_PARTITIONS,
            weighting.document_weight / np.diff(passages.offsets),
            part_ids == part_id,
        )
        for block in passages.blocks(_SVD_BLOCK_PASSAGES):
            # Clamping the norm to 1 only affects passages with no terms.
            scales = np.sqrt(weights[passages.texts[block]]) / np.maximum(
                passages.lengths(block, weighting.idf), 1
            )
            yield part_id, _TfIdf(
                passages, block, weighting.idf, scales.astype(np.float32)
            )
