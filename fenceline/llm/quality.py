"""Score document quality by weighted k-nearest-neighbour voting in a latent semantic space.

A document's terms are its words plus word-shape features: first and last character class, length, and whether the
word repeats the previous one. Shape features let lists, all-caps text and spam cluster regardless of vocabulary.
Term weights and latent axes are fitted on all documents. The labelled examples are a bounded sample.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col

from fenceline.functions.columns import column
from fenceline.llm.latent import compute_idf, fit_svd, normalize_rows
from fenceline.llm.tasks import (
    apply_text_model,
    sample_rows,
    sanitize_text,
    with_struct_fields,
)
from fenceline.llm.text import Texts, lengths_to_segment_ids

MAX_EXAMPLES = 16_384
NUM_NEIGHBOURS = 25
SVD_RANK = 64

# Votes are weighted by cosine similarity raised to this power. The mean label is added as a weak prior.
_SIMILARITY_EXPONENT = 4
_PRIOR_WEIGHT = 1e-3
_DOCUMENT_BATCH_SIZE = 128
_QUANTIZATION_SCALE = 1 << 11

# Character classes for a word's first and last byte. All other bytes, including non-ASCII ones, map to class 0.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    "\"'()[]{}<>",
    "#$%&*+-/=@\\^_`|~",
)
_BYTE_TO_CLASS = np.array(
    [
        sum(
            class_id * (chr(code) in chars)
            for class_id, chars in enumerate(_BYTE_CLASSES, 1)
        )
        for code in range(256)
    ]
)
_SHAPES, _TERMS = 1024, 4096

_SCORE_SCHEMA = pa.struct({"quality_score": pa.float64()})
_VECTOR_SCHEMA = pa.struct({"vector": pa.list_(pa.float32())})


@dataclass(frozen=True)
class _EmbeddingSpace:
    idf: np.ndarray
    axes: np.ndarray

    def vectors(self, texts: pa.Array) -> np.ndarray:
        """Embed texts as unit vectors, quantized so float32 dot products are exact and ties don't depend on batching."""
        embeddings = normalize_rows(
            _compute_tf_idf(self.idf, texts) @ self.axes.astype(float)
        )
        return (
            np.round(embeddings * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE
        ).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """A k-nearest-neighbour model holding the unit vectors of the labelled examples and their labels in [0, 1]."""

    space: _EmbeddingSpace
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int = NUM_NEIGHBOURS

    def score(self, df: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace the ``quality_score`` column, with values in [0, 1].

        Each document is compared with every example, and all examples tied for the k-th neighbour vote. Text that
        is null, empty or dissimilar to every example gets the mean label. If there are no examples, every score is
        0.5. Texts are not truncated, and a row's score depends only on its text. An empty DataFrame returns no rows.
        """
        return with_struct_fields(
            df,
            apply_text_model(df, text, self, QualityModel._scores, _SCORE_SCHEMA),
            _SCORE_SCHEMA,
        )

    def _scores(self, texts: pa.Array) -> list[np.ndarray]:
        if len(self.labels) == 0:
            return [np.full(len(texts), 0.5)]
        vectors = self.space.vectors(texts)
        blocks = np.array_split(vectors, -(-len(vectors) // _DOCUMENT_BATCH_SIZE))
        return [
            np.concatenate([self._vote(block @ self.examples.T) for block in blocks])
        ]

    def _vote(self, cosines: np.ndarray) -> np.ndarray:
        kth = max(0, len(self.labels) - self.neighbours)
        min_cosine = np.maximum(np.partition(cosines, kth, axis=1)[:, kth, None], 1e-6)
        doc_idx, neighbour_idx = np.divmod(
            np.flatnonzero(cosines >= min_cosine), len(self.labels)
        )
        weights = cosines[doc_idx, neighbour_idx].astype(float) ** _SIMILARITY_EXPONENT
        weighted_sum = (
            np.bincount(doc_idx, weights * self.labels[neighbour_idx], len(cosines))
            + _PRIOR_WEIGHT * self.labels.mean()
        )
        return weighted_sum / (
            np.bincount(doc_idx, weights, len(cosines)) + _PRIOR_WEIGHT
        )


def fit_quality_model(
    df: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    rank: int = SVD_RANK,
) -> QualityModel:
    """Fit the embedding space on all of ``df``, then embed at most ``max_examples`` of its labelled rows.

    The size of the broadcast model scales with ``max_examples * rank``. Labels that are null, outside [0, 1] or have
    no matching row are ignored. Multiple labels for a key are averaged, and rows with the same key are deduplicated
    to one example.
    """
    docs_df = df.select(column(key).alias("key"), sanitize_text(text).alias("text"))
    idf = compute_idf(docs_df.select("text"), _extract_terms, _TERMS)
    space = _EmbeddingSpace(
        idf,
        fit_svd(docs_df.select("text"), partial(_build_tf_idf_rows, idf), _TERMS, rank),
    )

    labels_df = labels.select(
        column(key).alias("key"), column(label).cast("double").alias("label")
    )
    labels_df = (
        labels_df.filter(col("label").between(0, 1))
        .groupBy("key")
        .agg(avg("label").alias("label"))
    )
    sampled_df = sample_rows(
        labels_df.join(docs_df, "key", "left_semi"), "key", max_examples
    )
    examples_df = docs_df.join(broadcast(sampled_df), "key")
    vector_col = apply_text_model(
        examples_df, "text", space, _embed_texts, _VECTOR_SCHEMA
    )["vector"]
    embedded_df = (
        examples_df.withColumn("vector", vector_col)
        .groupBy("key", "label")
        .agg(F.min("vector").alias("vector"))
    )
    table = embedded_df.toArrow().sort_by("key")
    vectors = (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, space.axes.shape[1])
    )
    return QualityModel(space, vectors, table["label"].to_numpy())


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    content = Texts.of(texts)
    words = content.words()
    text_ids = lengths_to_segment_ids(words.counts)
    is_repeat = np.zeros(len(text_ids), bool)
    is_repeat[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )
    first_class, last_class = (
        _BYTE_TO_CLASS.take(content.data.take(offsets))
        for offsets in (words.starts, words.starts + words.lengths - 1)
    )
    shape_ids = (
        first_class << 7
        | last_class << 4
        | np.minimum(words.lengths >> 1, 7) << 1
        | is_repeat
    )
    hash_buckets = ((words.hashes >> 32) * (_TERMS - _SHAPES) >> 32).view(np.int64)
    return np.concatenate([text_ids, text_ids]), np.concatenate(
        [shape_ids, _SHAPES + hash_buckets]
    )


def _compute_tf_idf(idf: np.ndarray, texts: pa.Array) -> np.ndarray:
    text_ids, term_ids = _extract_terms(texts)
    counts = np.zeros((len(texts), _TERMS), np.float32)
    np.add.at(counts.ravel(), text_ids * _TERMS + term_ids, np.float32(1))
    return normalize_rows(np.sqrt(counts, out=counts) * idf)


def _build_tf_idf_rows(idf: np.ndarray, batch: pa.RecordBatch) -> list[np.ndarray]:
    return [_compute_tf_idf(idf, batch["text"])]


def _embed_texts(space: _EmbeddingSpace, texts: pa.Array) -> list[list[np.ndarray]]:
    return [list(space.vectors(texts))]
