from random import Random

import numpy as np
import pyarrow as pa
import pytest

from fenceline.llm import quality
from fenceline.llm.quality import fit_quality_model
from tests.llm.corpus import TEXTS_DDL, generate_text, with_conflicting_columns, words
from tests.support import rows

LABELS_DDL = "doc_id bigint, quality int"


def make_labelled_texts(seed: int, count: int) -> list[tuple[str, int]]:
    """Generate prose (label 1) and three kinds of low-quality text (label 0) from the same vocabulary."""
    rng, examples = Random(seed), []
    for _ in range(count):
        tokens = words(rng, rng.randint(30, 200))
        low_quality = rng.choice(
            [
                " | ".join(tokens),
                "!! ".join(tokens).upper(),
                f"{tokens[0]} " * 40 + f"{tokens[1]} " * 30,
            ]
        )
        examples += [
            (low_quality, 0),
            (generate_text(rng, len(tokens)), 1),
            (generate_text(rng, len(tokens), "south"), 1),
        ]
    return examples


@pytest.fixture(scope="module")
def texts_and_labels(frame):
    texts, labels = zip(*make_labelled_texts(0, 120), strict=True)
    return frame(enumerate(texts), TEXTS_DDL), frame(enumerate(labels), LABELS_DDL)


@pytest.fixture(scope="module")
def model(texts_and_labels):
    return fit_quality_model(*texts_and_labels, max_examples=300)


def scores(model, frame, texts) -> list[float]:
    return [row[-1] for row in rows(model.score(frame(enumerate(texts), TEXTS_DDL)))]


def test_classifies_unseen_texts_accurately(model, frame):
    texts, labels = zip(*make_labelled_texts(1, 50), strict=True)
    assert len(model.labels) == 300
    assert np.mean((np.array(scores(model, frame, texts)) >= 0.5) == labels) >= 0.97


def test_scores_match_exact_weighted_knn(model, frame):
    rng = Random(2)
    texts = [
        generate_text(rng, 40) + " | ".join(words(rng, count))
        for count in range(0, 60, 3)
    ]
    expected = []
    for vector in model.space.vectors(pa.array(texts)):
        neighbours = sorted(zip(model.examples @ vector, model.labels, strict=True))[
            -quality.NUM_NEIGHBOURS :
        ]
        votes = [(cosine**4, label) for cosine, label in neighbours] + [
            (1e-3, model.labels.mean())
        ]
        expected.append(
            sum(weight * label for weight, label in votes)
            / sum(weight for weight, _ in votes)
        )
    assert scores(model, frame, texts) == pytest.approx(expected, abs=1e-4)


def test_score_is_independent_of_other_texts_in_batch(model, frame):
    rng = Random(4)
    borderline_text = generate_text(rng, 40) + " | ".join(words(rng, 20))
    [standalone_score] = scores(model, frame, [borderline_text])
    assert set(
        scores(model, frame, [borderline_text, generate_text(rng, 30)] * 333)[::2]
    ) == {standalone_score}


def test_svd_components_capture_nearly_as_much_energy_as_exact_svd(
    model, texts_and_labels
):
    matrix = quality._compute_tf_idf(
        model.space.idf, pa.array(text for _, text in rows(texts_and_labels[0]))
    )
    exact_energy = np.square(
        np.linalg.svd(matrix, compute_uv=False)[: quality.SVD_RANK]
    ).sum()
    assert np.square(matrix @ model.space.axes).sum() > 0.9 * exact_energy
    np.testing.assert_allclose(
        model.space.axes.T @ model.space.axes, np.eye(quality.SVD_RANK), atol=1e-4
    )


def test_empty_texts_score_the_label_mean_and_long_texts_are_not_truncated(
    model, frame
):
    rng = Random(3)
    prefix = generate_text(rng, 2_000)
    null_score, empty_score, clean_score, noisy_score = scores(
        model, frame, [None, "", prefix, prefix + " | ".join(words(rng, 100_000))]
    )
    assert null_score == empty_score == pytest.approx(model.labels.mean())
    assert noisy_score < 0.5 < clean_score


def test_handles_invalid_labels_duplicates_ties_and_conflicting_columns(frame):
    records = [
        *((doc_id, "same text") for doc_id in range(40)),
        (0, "same text"),
        (None, "no key"),
        (50, None),
    ]
    df = with_conflicting_columns(frame(records, TEXTS_DDL), "quality", "quality_score")
    labels_df = frame(
        [
            *((doc_id, int(doc_id < 10)) for doc_id in range(40)),
            (0, 1),
            (1, None),
            (None, 1),
            (99, 1),
        ],
        LABELS_DDL,
    )
    scored_df = fit_quality_model(
        df, with_conflicting_columns(labels_df, "text")
    ).score(df)
    assert scored_df.columns == df.columns
    assert [row[0] for row in rows(scored_df.select("quality_score"))] == pytest.approx(
        [0.25] * len(records)
    )


def test_untrained_model_scores_one_half(frame):
    untrained_model = fit_quality_model(frame([], TEXTS_DDL), frame([], LABELS_DDL))
    assert scores(untrained_model, frame, ["words"]) == [0.5]
    assert scores(untrained_model, frame, []) == []
