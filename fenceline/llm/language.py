"""Language identification with support for multilingual documents.

Each language is modelled as a character trigram distribution estimated from all labelled documents. Each document
is a mixture of short, single-language segments. Expectation-maximisation (EM) estimates the mixture weights, and
languages are selected greedily by descending weight while each improves the likelihood by more than a penalty.
An extra background component with a uniform trigram distribution accounts for text that fits no learned language.
"""

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, col, lit, map_filter, map_values

from fenceline.functions.columns import column
from fenceline.llm.tasks import (
    apply_text_model,
    sum_over_tasks,
    sanitize_text,
    with_struct_fields,
)
from fenceline.llm.text import SPACE, Texts, lengths_to_offsets, ranges

UNDETERMINED = "und"

SEGMENT_LETTERS = 16
MIN_SCORE = 0.5
MIN_SHARE = 0.5

# Each additional language must improve the log-likelihood by PENALTY * log(number of letters).
PENALTY = 2.0
_EM_ITERATIONS = 8

# Trigrams are hashed into 2**18 buckets per language, or fewer if needed to keep the total within 2**23.
_CELL_BITS, _MODEL_BITS = 18, 23
_MIN_UNSEEN_SHARE = 1e-3

_PREDICTION_SCHEMA = pa.struct(
    {
        "lang_pred": pa.string(),
        "lang_score": pa.float64(),
        "lang_shares": pa.map_(pa.string(), pa.float64()),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """The learned languages, each with a row of trigram log-likelihood ratios against a uniform distribution."""

    languages: tuple[str, ...]
    evidence: np.ndarray

    def identify(self, df: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred``, ``lang_score`` and ``lang_shares``, replacing any existing columns with those names.

        ``lang_pred`` is the learned language with the largest share, with ties broken alphabetically. The score,
        from 0 to 1, is that share times the probability that the language is correct. ``lang_shares`` maps the
        selected languages to their shares, with ``und`` for text that fits none of them.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if no language was learned.
        Texts are not truncated, and each row is scored independently. Empty input returns no rows.
        """
        return with_struct_fields(
            df,
            apply_text_model(
                df, text, self, LanguageModel._identify, _PREDICTION_SCHEMA
            ),
            _PREDICTION_SCHEMA,
        )

    def keep_languages(
        self,
        df: DataFrame,
        languages: Collection[str] | None = None,
        text: str = "text",
        min_share: float = MIN_SHARE,
    ) -> DataFrame:
        """Keep rows where the combined share of ``languages`` (default: all learned) is at least ``min_share``.

        Documents that mix several of these languages are kept. Those that are null, have no letters or are mostly
        undetermined are dropped. If no language was learned, all rows with letters are kept. Raises ``ValueError``
        if a requested language was not learned.
        """
        languages = set(self.languages if languages is None else languages)
        if unknown := languages.difference(self.languages):
            raise ValueError(f"No text was labelled {', '.join(sorted(unknown))}.")
        if not self.languages:
            return self.keep_identified(df, text)
        shares = apply_text_model(
            df, text, self, LanguageModel._identify, _PREDICTION_SCHEMA
        )["lang_shares"]
        target_shares = map_values(
            map_filter(shares, lambda name, _: name.isin(sorted(languages)))
        )
        return df.filter(
            aggregate(target_shares, lit(0.0), lambda total, share: total + share)
            >= min_share
        )

    def keep_identified(
        self, df: DataFrame, text: str = "text", min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Keep rows with ``lang_score`` of at least ``min_score``, or all with letters if no language was learned."""
        if not self.languages:
            return df.filter(sanitize_text(text).rlike(r"\p{L}"))
        return df.filter(
            apply_text_model(
                df, text, self, LanguageModel._identify, _PREDICTION_SCHEMA
            )["lang_score"]
            >= min_score
        )

    def _identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list]:
        names = np.array([*self.languages, UNDETERMINED], object)
        buckets, letter_counts = _hash_trigrams(
            texts, self.evidence.shape[1].bit_length() - 1
        )
        predicted = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        shares = np.zeros((len(names), len(texts)))
        if self.languages and len(buckets):
            has_letters = letter_counts > 0
            segments = _Segments(self.evidence, buckets, letter_counts[has_letters])
            shares[:, has_letters] = mixture = segments.select_mixture()
            dominant = np.where(
                mixture[:-1].any(axis=0), mixture[:-1], segments.totals[:-1]
            ).argmax(axis=0)
            predicted[has_letters], scores[has_letters] = names[
                dominant
            ], segments.score(mixture, dominant)
        selected = [
            [(name, share) for name, share in zip(names, row) if share]
            for row in shares.T.tolist()
        ]
        return predicted, scores, selected


def fit_language_model(
    df: DataFrame, label: str = "lang", text: str = "text"
) -> LanguageModel:
    """Fit a trigram model on all labelled rows. Languages whose texts contain no letters are skipped."""
    labelled = df.select(
        column(label).cast("string").alias("label"), sanitize_text(text).alias("text")
    )
    labelled = labelled.filter(col("label") != UNDETERMINED)
    names = sorted(row.label for row in labelled.select("label").distinct().collect())
    bits = max(1, min(_CELL_BITS, _MODEL_BITS - len(names).bit_length()))
    counts = sum_over_tasks(
        labelled, partial(_count_trigrams, names, bits), len(names), 1 << bits
    )
    has_trigrams = counts.any(axis=1)
    counts = counts[has_trigrams]

    # Witten-Bell smoothing: estimate the probability mass of unseen trigrams from the rate of first occurrences.
    num_distinct = np.count_nonzero(counts, axis=1, keepdims=True)
    total = counts.sum(axis=1, keepdims=True)
    unseen_mass = np.maximum(num_distinct / (num_distinct + total), _MIN_UNSEEN_SHARE)
    # Each letter appears in three trigrams, so divide by 3 to avoid overcounting.
    log_ratios = (
        np.log((1 - unseen_mass) * counts / total * (1 << bits) + unseen_mass) / 3
    )
    return LanguageModel(
        tuple(np.array(names, object)[has_trigrams]), log_ratios.astype(np.float32)
    )


def _hash_trigrams(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter, and the letter count of each text."""
    normalized = Texts.lower_case(texts).letters(digits=False)
    content = normalized.data.tobytes().decode()
    code_points = np.frombuffer(f" {content} ".encode("utf-32-le"), "<u4")
    hashes = (code_points[:-2] * np.uint32(0x85EBCA6B) ^ code_points[1:-1]) * np.uint32(
        0xC2B2AE35
    ) ^ code_points[2:]
    buckets = (hashes * np.uint32(0x9E3779B1) >> 32 - bits)[code_points[1:-1] != SPACE]
    is_letter_start = (normalized.data != SPACE) & (normalized.data & 0xC0 != 0x80)
    return buckets.astype(np.intp), np.add.reduceat(
        is_letter_start, normalized.offsets[:-1], dtype=np.int64
    )


def _count_trigrams(
    names: list[str], bits: int, counts: np.ndarray, batch: pa.RecordBatch
) -> None:
    buckets, letter_counts = _hash_trigrams(batch["text"], bits)
    language_ids = (
        pc.index_in(batch["label"], pa.array(names)).to_numpy().astype(np.intp)
    )
    np.add.at(
        counts.ravel(), np.repeat(language_ids << bits, letter_counts) + buckets, 1.0
    )


class _Segments:
    """Segments of a batch of documents. Arrays have a row per component and a column per segment or document."""

    def __init__(
        self, log_ratios: np.ndarray, buckets: np.ndarray, letter_counts: np.ndarray
    ):
        self.letters = letter_counts
        self.counts = np.maximum(1, letter_counts // SEGMENT_LETTERS)
        self.firsts = lengths_to_offsets(self.counts)[:-1]
        starts = np.repeat(
            lengths_to_offsets(letter_counts)[:-1], self.counts
        ) + SEGMENT_LETTERS * ranges(0, self.counts)
        self.logs = np.zeros((len(log_ratios) + 1, len(starts)), np.float32)
        for segment_log_ratios, trigram_log_ratios in zip(
            self.logs[:-1], log_ratios, strict=True
        ):
            np.add.reduceat(
                trigram_log_ratios.take(buckets), starts, out=segment_log_ratios
            )
        self.totals = self._per_document(self.logs)
        self.likelihoods = np.exp(np.maximum(self.logs - self.logs.max(axis=0), -30))

    def _per_document(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.firsts, axis=-1)

    def _joint(self, shares: np.ndarray) -> np.ndarray:
        return self.likelihoods * np.repeat(shares, self.counts, axis=1)

    def _fit(
        self, component_mask: np.ndarray, steps: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over the components in ``component_mask`` and return the mixture weights and log-likelihood."""
        shares = (component_mask / component_mask.sum(axis=0)).astype(np.float32)
        for _ in range(steps):
            joint = self._joint(shares)
            expected_counts = (
                self._per_document(joint / joint.sum(axis=0))
                + np.float32(1e-6) * component_mask
            )
            shares = expected_counts / expected_counts.sum(axis=0)
        return shares, self._per_document(np.log(self._joint(shares).sum(axis=0)))

    def select_mixture(self) -> np.ndarray:
        """Return each document's mixture weights, selecting components greedily by penalised likelihood."""
        unconstrained_shares, _ = self._fit(
            np.ones(self.totals.shape, bool), _EM_ITERATIONS
        )
        ranks = np.argsort(
            np.argsort(-unconstrained_shares, axis=0, kind="stable"), axis=0
        )
        best_shares, best_log_likelihood = self._fit(ranks == 0, steps=0)
        improving = np.ones(len(self.counts), bool)
        for num_added in range(1, len(self.logs)):
            shares, log_likelihood = self._fit(ranks <= num_added, _EM_ITERATIONS)
            log_likelihood = log_likelihood - num_added * PENALTY * np.log(
                self.letters + 1
            )
            improving &= log_likelihood > best_log_likelihood
            if not improving.any():
                break
            best_shares[:, improving], best_log_likelihood[improving] = (
                shares[:, improving],
                log_likelihood[improving],
            )
        return best_shares

    def score(self, shares: np.ndarray, dominant: np.ndarray) -> np.ndarray:
        """Return the dominant language's share times its posterior probability on the segments assigned to it."""
        joint = self._joint(shares)
        doc_indices = np.arange(len(dominant))
        responsibilities = joint[
            np.repeat(dominant, self.counts), np.arange(joint.shape[1])
        ] / joint.sum(axis=0)
        logits = self._per_document(self.logs * responsibilities)
        odds = np.exp(logits - logits.max(axis=0))
        return (
            shares[dominant, doc_indices]
            * odds[dominant, doc_indices]
            / odds.sum(axis=0)
        )
