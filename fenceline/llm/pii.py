"""Detect and redact personally identifiable information (PII).

Strict rules always detect email addresses, IPv4 addresses, card numbers and international phone numbers in their
standard formats. In addition, high-recall generators produce overlapping candidate spans: card numbers adjacent to
other digits, national phone numbers, social security numbers, IBANs, IPv6 addresses and obfuscated email addresses.
Boosted trees score each candidate on its format and context, and a calibrated per-kind threshold selects which
ones to redact.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, xxhash64

from fenceline.functions.columns import column
from fenceline.llm.boosting import BoostedTrees, fit_boosted_trees
from fenceline.llm.pii_candidates import (
    NUM_FEATURES,
    GENERATORS,
    RULES,
    PREFILTER_PATTERN,
    CandidateGenerator,
    DetectionRule,
    Span,
    extract_candidate_features,
)
from fenceline.llm.pii_examples import generate_labelled_sentences
from fenceline.llm.tasks import (
    Batches,
    apply_text_model,
    map_batches,
    sanitize_text,
    with_struct_fields,
)
from fenceline.sources.workspace import create_local_df

RULE_KINDS = tuple(rule.kind for rule in RULES)
KINDS = RULE_KINDS + tuple(generator.kind for generator in GENERATORS)

MAX_EXAMPLES = 50_000
TARGET_PRECISION = 0.95

_CANDIDATE_BATCH_SIZE = 10_000

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "probability": pa.float64(),
    }
)
_SPANS_SCHEMA = pa.struct({"pii_spans": pa.list_(_SPAN_TYPE)})
_REDACTED_SCHEMA = pa.struct({"text": pa.string()})


class _Detection(NamedTuple):
    kind: str
    start: int
    end: int
    probability: float


@dataclass(frozen=True)
class PiiDetector:
    """A boosted-tree classifier for candidate spans, with the minimum probability required to accept each kind."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]

    def find(self, df: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace ``pii_spans``, an array of structs with ``kind``, ``start``, ``end`` and ``probability``.

        Offsets are in code points. Spans are sorted by kind, in ``KINDS`` order, then by start. Rule matches have
        probability 1 and may overlap across kinds. Candidates fully covered by rule matches are dropped. Among
        overlapping candidates, the longest is kept, with ties broken by highest probability, then earliest start.
        Null or empty text has no spans. Each row is scanned independently and without truncation. An empty
        DataFrame returns no rows.
        """
        return with_struct_fields(
            df,
            apply_text_model(df, text, self, PiiDetector._findings, _SPANS_SCHEMA),
            _SPANS_SCHEMA,
        )

    def redact(self, df: DataFrame, text: str = "text") -> DataFrame:
        """Replace each span, or group of overlapping spans, with a tag such as ``<EMAIL>``. Nulls are preserved."""
        redacted = apply_text_model(
            df, text, self, PiiDetector._redacted, _REDACTED_SCHEMA
        )["text"]
        return df.withColumn(text, coalesce(redacted, column(text)))

    def _findings(self, texts: pa.Array) -> list[list[list[_Detection]]]:
        scanner = _RegexScanner(texts)
        rule_detections = defaultdict(list)
        model_detections = defaultdict(list)
        for row, _, span in scanner.spans(RULES):
            rule_detections[row].append(_Detection(*span, 1.0))
        candidates = scanner.spans(GENERATORS)
        while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
            for (row, _, span), probability in zip(
                batch, self.trees.probabilities(scanner.features(batch)), strict=True
            ):
                if probability >= self.thresholds[span.kind]:
                    model_detections[row].append(_Detection(*span, float(probability)))
        return [
            [
                _resolve_overlaps(rule_detections[row], model_detections[row])
                for row in range(len(texts))
            ]
        ]

    def _redacted(self, texts: pa.Array) -> list[list[str | None]]:
        """Return the redacted texts, with None for unchanged ones to avoid sending them back to the JVM."""
        rows = zip(texts, *self._findings(texts), strict=True)
        return [
            [
                _redact_text(text.as_py(), detections) if detections else None
                for text, detections in rows
            ]
        ]


def generate_training_examples(
    spark: SparkSession, count: int = 8_000, seed: int = 333
) -> DataFrame:
    """Generate synthetic labelled sentences with the schema that :func:`fit_detector` expects."""
    ddl = "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
    return create_local_df(spark, generate_labelled_sentences(count, seed), ddl)


def fit_detector(
    labelled_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    precision: float = TARGET_PRECISION,
) -> PiiDetector:
    """Train a detector on rows of ``text`` and ground-truth ``spans``, using at most ``max_examples`` candidates.

    Candidates from a third of the texts are held out to calibrate the probabilities and tune the thresholds. Each
    kind gets the lowest threshold, starting at 0.5, that achieves the target ``precision``. If there is no such
    threshold, for example because the kind has no examples, all candidates of that kind are rejected.
    """
    hashed_df = labelled_df.select(
        sanitize_text("text").alias("text"), "spans", xxhash64("text").alias("luck")
    )
    examples_df = map_batches(
        hashed_df,
        _label_candidates,
        "luck bigint, kind string, features array<float>, label boolean",
    )
    sample = examples_df.orderBy("luck", "features").limit(max_examples).toArrow()
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
    )
    kinds = sample["kind"].to_numpy()
    labels = sample["label"].to_numpy()
    held_out = sample["luck"].to_numpy() % 3 == 0

    trees = fit_boosted_trees(features[~held_out], labels[~held_out]).calibrated(
        features[held_out], labels[held_out]
    )
    probabilities = trees.probabilities(features)
    masks_by_kind = {
        generator.kind: held_out & (kinds == generator.kind) for generator in GENERATORS
    }
    return PiiDetector(
        trees,
        {
            kind: _find_precision_threshold(
                probabilities[mask], labels[mask], precision
            )
            for kind, mask in masks_by_kind.items()
        },
    )


def _find_precision_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in np.arange(50, 100) / 100:
        accepted_labels = labels[probabilities >= threshold]
        if len(accepted_labels) and accepted_labels.mean() >= precision:
            return float(threshold)
    return np.inf


class _RegexScanner:
    """Scans a batch of texts. Arrow's regex engine prefilters them, so Python only locates spans in those that match."""

    def __init__(self, texts: pa.Array):
        self.rows = np.flatnonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN))
        self.suspects = texts.take(self.rows)
        self.texts = dict(
            zip(self.rows.tolist(), self.suspects.to_pylist(), strict=True)
        )

    def spans(
        self, matchers: Sequence[DetectionRule | CandidateGenerator]
    ) -> Iterator[tuple[int, DetectionRule | CandidateGenerator, Span]]:
        for matcher in matchers:
            for row in self.rows[
                np.flatnonzero(pc.match_substring_regex(self.suspects, matcher.pattern))
            ].tolist():
                yield from (
                    (row, matcher, span) for span in matcher.spans(self.texts[row])
                )

    def features(
        self, candidates: Sequence[tuple[int, CandidateGenerator, Span]]
    ) -> np.ndarray:
        return np.array(
            [
                extract_candidate_features(self.texts[row], span, generator)
                for row, generator, span in candidates
            ],
            "f4",
        )


def _label_candidates(batches: Batches) -> Batches:
    for batch in batches:
        scanner = _RegexScanner(batch["text"])
        if candidates := list(scanner.spans(GENERATORS)):
            true_spans = [
                [Span(**fields) for fields in spans or () if fields]
                for spans in batch["spans"].tolist()
            ]
            yield pa.record_batch(
                {
                    "luck": batch["luck"].take([row for row, _, _ in candidates]),
                    "kind": [span.kind for _, _, span in candidates],
                    "features": list(scanner.features(candidates)),
                    "label": [span in true_spans[row] for row, _, span in candidates],
                }
            )


def _resolve_overlaps(
    rule_detections: list[_Detection], model_detections: list[_Detection]
) -> list[_Detection]:
    if not model_detections:
        return rule_detections
    rule_mask, model_mask = np.zeros(
        (2, max(span.end for span in model_detections)), bool
    )
    for span in rule_detections:
        rule_mask[span.start : span.end] = True
    selected = list(rule_detections)
    for span in sorted(
        model_detections,
        key=lambda span: (span.start - span.end, -span.probability, span.start),
    ):
        if (
            not rule_mask[span.start : span.end].all()
            and not model_mask[span.start : span.end].any()
        ):
            model_mask[span.start : span.end] = True
            selected.append(span)
    return sorted(selected, key=lambda span: (KINDS.index(span.kind), span.start))


def _redact_text(text: str, detections: Sequence[_Detection]) -> str:
    parts, cursor = [], 0
    for span in sorted(detections, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
