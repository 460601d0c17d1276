"""Latent semantic analysis: inverse document frequencies and a randomised SVD, computed in passes over the texts.

The SVD follows Halko, Martinsson and Tropp (2011), applied to the Gram matrix of the TF-IDF rows. Rows are never
persisted or shuffled: each task multiplies its rows by a tall-and-skinny matrix, and Spark sums the products.
"""

from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fenceline.llm.tasks import sum_over_tasks
from fenceline.llm.text import distinct, lengths_to_offsets

SEED = 333
_OVERSAMPLING = 16

# Returns the text index and term index of every term occurrence in a batch of texts.
TermExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Returns a batch's matrix rows as dense blocks with one column per term.
Rows = Callable[[pa.RecordBatch], Iterable[np.ndarray]]

# Like ``Rows`` for multiple matrices: returns (matrix index, block) pairs. Blocks only need to support ``@`` and ``T``.
IndexedRowExtractor = Callable[[pa.RecordBatch], Iterable[tuple]]


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    return (
        matrix
        / np.maximum(np.sqrt(np.einsum("ij,ij->i", matrix, matrix)), 1e-20)[:, None]
    )


def compute_idf(
    texts: DataFrame, extract_terms: TermExtractor, num_terms: int
) -> np.ndarray:
    """Compute each term's smoothed inverse document frequency over the ``text`` column. Values are at least 1."""

    def count_documents(doc_counts: np.ndarray, batch: pa.RecordBatch) -> None:
        text_ids, term_ids = extract_terms(batch["text"])
        pairs = distinct(
            (text_ids * num_terms + term_ids).astype(
                np.min_scalar_type(len(batch) * num_terms)
            )
        )
        doc_counts[:-1] += np.bincount(
            (pairs % max(num_terms, 1)).astype(np.intp), minlength=num_terms
        )
        doc_counts[-1] += len(batch)

    doc_counts = sum_over_tasks(texts, count_documents, num_terms + 1)
    return (1 + np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1]))).astype(np.float32)


def fit_svd(
    texts: DataFrame, extract_rows: Rows, num_terms: int, rank: int, seed: int = SEED
) -> np.ndarray:
    """Compute up to ``rank`` leading right singular vectors in two passes and return them as orthonormal columns."""
    return fit_multiple_svds(
        texts,
        lambda batch: ((0, block) for block in extract_rows(batch)),
        [num_terms],
        rank,
        seed,
    )[0]


def fit_multiple_svds(
    texts: DataFrame,
    extract_rows: IndexedRowExtractor,
    vocab_sizes: Sequence[int],
    rank: int,
    seed: int = SEED,
) -> list[np.ndarray]:
    """Compute :func:`fit_svd` for multiple matrices in two shared passes. ``vocab_sizes`` gives their column counts."""
    sc = texts.sparkSession.sparkContext
    sketch_size = min(max(vocab_sizes), rank + _OVERSAMPLING)
    term_slices = [
        slice(*bounds) for bounds in pairwise(lengths_to_offsets(vocab_sizes))
    ]
    random_projection = sc.broadcast(
        np.random.default_rng(seed).standard_normal(
            (max(vocab_sizes), sketch_size), np.float32
        )
    )

    def accumulate_sketches(sketches: np.ndarray, batch: pa.RecordBatch) -> None:
        for matrix_id, block in extract_rows(batch):
            sketches[term_slices[matrix_id]] += block.T @ (
                block @ random_projection.value[: vocab_sizes[matrix_id]]
            )

    sketches = sum_over_tasks(texts, accumulate_sketches, sum(vocab_sizes), sketch_size)
    bases = [
        np.linalg.qr(sketches[term_slice]).Q.astype(np.float32)
        for term_slice in term_slices
    ]
    broadcast_bases = sc.broadcast(bases)
    widths = [basis.shape[1] for basis in bases]

    def accumulate_gram_matrices(
        gram_matrices: np.ndarray, batch: pa.RecordBatch
    ) -> None:
        for matrix_id, block in extract_rows(batch):
            projected = block @ broadcast_bases.value[matrix_id]
            gram_matrices[matrix_id, : widths[matrix_id], : widths[matrix_id]] += (
                projected.T @ projected
            )

    gram_matrices = sum_over_tasks(
        texts, accumulate_gram_matrices, len(vocab_sizes), sketch_size, sketch_size
    )
    rotations = (
        np.linalg.eigh(gram[:width, :width]).eigenvectors
        for gram, width in zip(gram_matrices, widths, strict=True)
    )
    return [
        (basis @ rotation[:, ::-1][:, :rank]).astype(np.float32)
        for basis, rotation in zip(bases, rotations, strict=True)
    ]
