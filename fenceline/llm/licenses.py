"""Paragraph-level detection of licence notices in documents.

A logistic regression on binary unigram and bigram features classifies each paragraph as a known licence family, an
unknown licence or ordinary prose. Its temperature and the unknown-class bias are calibrated on held-out paragraphs.
A predicted family is confirmed only if the paragraph matches one of its templates, which also identifies the licence.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, length, split, xxhash64

from fenceline.llm import license_templates
from fenceline.llm.license_templates import (
    FAMILIES,
    NONE,
    TEMPLATES,
    UNKNOWN,
    generate_labelled_paragraphs,
)
from fenceline.llm.tasks import (
    apply_text_model,
    sample_rows,
    sanitize_text,
    with_struct_fields,
)
from fenceline.llm.text import (
    GOLDEN_RATIO,
    Texts,
    distinct,
    lengths_to_segment_ids,
    lookup_indices,
)

CLASSES = (NONE, UNKNOWN, *FAMILIES)

PROSE_PARAGRAPHS = 1_000
EXAMPLES_PER_CLASS = 200

# Minimum fraction of a template's unigrams and bigrams that a paragraph must contain to match it.
TEMPLATE_SHARE = 0.8

_PARAGRAPH_BATCH_SIZE = 1_024
_LINE_BREAK, _RETURN = ord("\n"), ord("\r")
_PARAGRAPH_TERMINATORS = list(b".!?\n")

_NOTICE_TYPE = pa.struct(
    {
        "line": pa.int64(),
        "family": pa.string(),
        "license": pa.string(),
        "probability": pa.float64(),
        "template_share": pa.float64(),
    }
)
_NOTICES_SCHEMA = pa.struct({"license_notices": pa.list_(_NOTICE_TYPE)})


class _Paragraphs:
    """A batch of texts split into paragraphs, with each paragraph's text index, starting line and n-grams.

    A paragraph ends at a blank line or at a line that ends a sentence. Other line breaks are treated as soft wraps.
    """

    def __init__(self, texts: pa.Array):
        content = Texts.lower_case(texts)
        line_breaks = np.flatnonzero(content.data == _LINE_BREAK)
        last_bytes = content.data[
            line_breaks - 1 - (content.data[line_breaks - 1] == _RETURN)
        ]
        starts = np.union1d(
            content.offsets[:-1],
            line_breaks[np.isin(last_bytes, _PARAGRAPH_TERMINATORS)] + 1,
        )
        self.texts = np.searchsorted(content.offsets, starts, "right") - 1
        self.lines = (
            1
            + np.searchsorted(line_breaks, starts)
            - np.searchsorted(line_breaks, content.offsets[self.texts])
        )

        words = content.letters().words()
        paragraph_ids = lengths_to_segment_ids(
            np.diff(np.searchsorted(words.starts, starts), append=len(words.starts))
        )
        bigrams = np.where(
            np.diff(paragraph_ids, append=-1) == 0,
            words.hashes * GOLDEN_RATIO + np.roll(words.hashes, -1),
            0,
        )
        self.ngrams = np.column_stack([words.hashes, bigrams]).ravel()
        self.owners = np.repeat(paragraph_ids, 2)

    def features(self, vocabulary: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a binary feature matrix per batch of paragraphs, with one column per vocabulary n-gram."""
        term_ids = lookup_indices(self.ngrams, vocabulary)
        in_vocabulary = np.flatnonzero(term_ids < len(vocabulary))
        term_ids = term_ids[in_vocabulary]
        paragraph_ids = self.owners[in_vocabulary]
        for start in range(0, len(self.texts), _PARAGRAPH_BATCH_SIZE):
            batch = np.zeros(
                (min(_PARAGRAPH_BATCH_SIZE, len(self.texts) - start), len(vocabulary)),
                np.float32,
            )
            batch_slice = slice(
                *np.searchsorted(paragraph_ids, [start, start + len(batch)])
            )
            batch[paragraph_ids[batch_slice] - start, term_ids[batch_slice]] = 1
            yield batch


def _featurize_paragraphs(
    paragraphs: Sequence[str], vocabulary: np.ndarray
) -> np.ndarray:
    return np.concatenate(
        list(_Paragraphs(pa.array(paragraphs, pa.string())).features(vocabulary))
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LicenseScanner:
    """A fitted classifier holding calibrated n-gram weights for each of ``CLASSES`` and each template's n-grams."""

    vocabulary: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    templates: np.ndarray

    def scan(self, df: DataFrame, text: str = "text") -> DataFrame:
        """Add ``license_notices`` in document order, replacing any existing column with that name.

        Each notice has the 1-based ``line`` where its paragraph starts, its ``family`` and ``license``, the
        ``probability`` of the predicted class and the ``template_share``. Notices that match no template have
        family ``unknown`` and a null licence. Ties between templates go to the longest, then the first. Null or
        empty texts have no notices. Texts are not truncated, each row is scanned independently, and empty input
        returns no rows.
        """
        return with_struct_fields(
            df,
            apply_text_model(df, text, self, LicenseScanner._notices, _NOTICES_SCHEMA),
            _NOTICES_SCHEMA,
        )

    def _notices(self, texts: pa.Array) -> list[list[list[tuple]]]:
        paragraphs = _Paragraphs(texts)
        notices = [[] for _ in range(len(texts))]
        for batch_index, batch in enumerate(paragraphs.features(self.vocabulary)):
            for row in np.flatnonzero(
                (batch @ self.weights + self.intercepts).argmax(axis=1)
            ):
                paragraph_id = batch_index * _PARAGRAPH_BATCH_SIZE + row
                notices[paragraphs.texts[paragraph_id]] += [
                    (paragraphs.lines[paragraph_id], *match)
                    for match in self._read(batch[row])
                ]
        return [notices]

    def _read(self, features: np.ndarray) -> list[tuple]:
        """Return all licences in a paragraph, masking each match's distinctive n-grams and then reclassifying.

        Templates contained in a matched template (such as the GPL in the Lesser GPL) cannot produce further matches.
        """
        template_sizes = self.templates.sum(axis=1)
        shares = self.templates @ features / template_sizes
        matches = {}
        while True:
            probabilities = _softmax(features @ self.weights + self.intercepts)
            family, probability = CLASSES[probabilities.argmax()], float(
                probabilities.max()
            )
            candidates = [
                i
                for i, template in enumerate(TEMPLATES)
                if template.family == family and family not in matches
            ]
            best = max(
                candidates, key=lambda i: (shares[i], template_sizes[i]), default=None
            )
            if best is None or shares[best] < TEMPLATE_SHARE:
                return list(matches.values()) or [
                    (
                        UNKNOWN,
                        None,
                        probability,
                        float(shares[candidates].max(initial=0)),
                    )
                ]
            matches[family] = (
                family,
                TEMPLATES[best].license,
                probability,
                float(shares[best]),
            )
            shares[
                self.templates @ self.templates[best] >= TEMPLATE_SHARE * template_sizes
            ] = 0
            is_family_ngram = self.weights.argmax(axis=1) == CLASSES.index(family)
            features = features * (1 - self.templates[best] * is_family_ngram)


def fit_license_scanner(
    df: DataFrame,
    text: str = "text",
    prose_paragraphs: int = PROSE_PARAGRAPHS,
    examples_per_class: int = EXAMPLES_PER_CLASS,
    seed: int = 333,
) -> LicenseScanner:
    """Train on synthetic notices from the templates, with up to ``prose_paragraphs`` corpus paragraphs as negatives."""
    template_texts = [template.text for template in TEMPLATES]
    sentences = (
        *license_templates.NOTICE_FORMATS,
        *license_templates.UNKNOWN_LICENSE_FORMATS,
        *license_templates.NEGATIVE_SENTENCES,
    )
    vocabulary = np.trim_zeros(
        distinct(_Paragraphs(pa.array([*template_texts, *sentences])).ngrams)
    )
    templates = _featurize_paragraphs(template_texts, vocabulary)
    prose = _sample_prose(df, text, prose_paragraphs)
    is_notice = (
        _featurize_paragraphs(prose, vocabulary) @ templates.T
        >= TEMPLATE_SHARE * templates.sum(axis=1)
    ).any(axis=1)
    prose = [
        paragraph
        for paragraph, excluded in zip(prose, is_notice, strict=True)
        if not excluded
    ]

    def make_examples(count: int, split_seed: int) -> tuple[np.ndarray, np.ndarray]:
        paragraphs, labels = zip(
            *generate_labelled_paragraphs(
                prose[split_seed % 2 :: 2], count, split_seed
            ),
            strict=True,
        )
        return _featurize_paragraphs(paragraphs, vocabulary), np.array(
            [CLASSES.index(label) for label in labels]
        )

    weights, intercepts = _fit_logistic_regression(
        df.sparkSession, *make_examples(examples_per_class, seed)
    )
    held_out_features, held_out_labels = make_examples(
        -(-examples_per_class // 3), seed + 1
    )
    scale, bias = _fit_calibration(
        held_out_features @ weights + intercepts, held_out_labels
    )
    return LicenseScanner(
        vocabulary, (scale * weights).astype("f4"), scale * intercepts + bias, templates
    )


def _sample_prose(df: DataFrame, text: str, limit: int) -> list[str]:
    """Sample distinct lines of at most 2,000 characters that do not mention licences, plus one empty line."""
    texts = sample_rows(df.select(sanitize_text(text).alias("text")), "text", limit)
    lines = texts.select(explode(split("text", "\n")).alias("line"))
    prose_lines = lines.filter(
        (length("line") <= 2_000) & ~col("line").rlike("(?i)licen[cs]")
    )
    return [
        "",
        *(
            row.line
            for row in prose_lines.distinct()
            .orderBy(xxhash64("line"))
            .limit(limit)
            .collect()
        ),
    ]


def _fit_logistic_regression(
    spark: SparkSession, features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    vectors = (
        Vectors.sparse(len(row), np.flatnonzero(row), row[row > 0]) for row in features
    )
    examples = spark.createDataFrame(
        zip(vectors, map(float, labels), strict=True), ["features", "label"]
    )
    regression = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=60
    )
    model = regression.fit(examples.coalesce(1))
    return model.coefficientMatrix.toArray().T, model.interceptVector.toArray()


def _fit_calibration(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Grid-search the logit scale (inverse temperature) and unknown-class bias that minimise held-out log loss."""
    is_unknown = np.array(CLASSES) == UNKNOWN

    def log_loss(params: tuple[float, np.ndarray]) -> float:
        probabilities = _softmax(params[0] * logits + params[1])
        return -np.log(probabilities[np.arange(len(labels)), labels] + 1e-12).mean()

    return min(
        product(
            np.geomspace(0.25, 4, 17),
            (bias * is_unknown for bias in np.linspace(-3, 3, 13)),
        ),
        key=log_loss,
    )
