"""All addresses and numbers in these tests are synthetic or published examples that belong to no real person."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fenceline.llm.boosting import fit_boosted_trees
from fenceline.llm.pii import RULE_KINDS, fit_detector, generate_training_examples
from fenceline.llm.pii_candidates import RULES
from tests.llm.corpus import TEXTS_DDL, with_conflicting_columns
from tests.support import get_physical_plan, rows

FRAGMENTS = [
    *"a_@.+- (é01",
    "b.c",
    "@b.c",
    "255.",
    "256",
    "1.2.",
    "0000",
    "4242",
    "+49",
]


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_training_examples(spark))


def find_spans_naive(text: str) -> list[tuple]:
    """Return the spans matched by an unoptimised reference implementation of the PII rules."""

    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_luhn_valid(value: str) -> bool:
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(reversed(extract_digits(value)))
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@settings(max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=15))
def test_rules_find_leftmost_matches(fragments):
    text = "".join(fragments)
    assert [span for rule in RULES for span in rule.spans(text)] == find_spans_naive(
        text
    )


def test_redacts_pii(detector, frame):
    cases = {
        "é😀 jo.doe@mail.example.com, 10.0.0.255": "é😀 <EMAIL>, <IP>",
        "Visa 4111 1111 1111 1111 or +49 30 901820.": "Visa <CARD> or <PHONE>.",
        "10.1.2.3@example.com": "<EMAIL>",
        "twice 1234567812345678 4111111111111111": "twice 1234567812345678 <BANKCARD>",
        "paid 3782 822463 10005 today": "paid <BANKCARD> today",
        "Ring (212) 555-0147 or 212-555-0148.": "Ring <TELEPHONE> or <TELEPHONE>.",
        "Phone: 2125550147": "Phone: <TELEPHONE>",
        "SSN 078-05-1120": "SSN <SSN>",
        "to GB82 WEST 1234 5698 7654 32 please": "to <IBAN> please",
        "from 2001:db8::8a2e:7334 again": "from <IPV6> again",
        "jo [at] example [dot] org": "<MAILBOX>",
    }
    assert rows(detector.redact(frame(enumerate(cases), TEXTS_DDL))) == list(
        enumerate(cases.values())
    )


def test_hard_negatives_and_edge_case_rows_are_unchanged(detector, frame):
    texts = [
        "Order 2125550147",
        "ISBN 978-3-16-148410-0",
        "on 2024-05-17 at 12:30:45",
        "pi is 3.14159265358979",
    ]
    texts += [
        "1.2.3.256",
        "4111111111111112",
        "in 1990 2000 2010 2021",
        "hash 0cab398dc11d1a2a11dc6572",
        None,
        "",
        "",
    ]
    df = with_conflicting_columns(
        frame([(None, text) for text in texts], TEXTS_DDL), "pii_spans"
    )
    assert rows(detector.redact(df)) == rows(df)
    assert detector.find(df).columns == df.columns
    assert rows(detector.find(df).select("pii_spans")) == [([],)] * len(texts)
    assert "Exchange" not in get_physical_plan(detector.redact(df))
    assert rows(detector.redact(frame([], TEXTS_DDL))) == []


def test_long_character_runs_take_linear_time(detector, frame):
    prefix = " ".join(
        ["a" * 300_000, "7" * 300_000, "@" + "b" * 300_000, "+1" + " " * 300_000, "x"]
    )
    redacted_df = detector.redact(
        frame([(1, f"{prefix} jo@example.com 1.2.3.4")], TEXTS_DDL)
    )
    assert rows(redacted_df) == [(1, f"{prefix} <EMAIL> <IP>")]


def test_high_recall_and_specificity_on_unseen_examples(spark, detector):
    is_true_positive, is_true_negative = [], []
    for row in detector.find(
        generate_training_examples(spark, 2_000, seed=1)
    ).collect():
        if row.spans:
            [expected] = row.spans
            is_true_positive.append(
                any(
                    span.start <= expected.start and span.end >= expected.end
                    for span in row.pii_spans
                )
            )
        else:
            is_true_negative.append(
                all(span.kind in RULE_KINDS for span in row.pii_spans)
            )
    assert np.mean(is_true_positive) > 0.95
    assert np.mean(is_true_negative) > 0.95


def test_untrained_detector_applies_only_rules(spark, frame):
    untrained_detector = fit_detector(generate_training_examples(spark, 0))
    redacted_df = untrained_detector.redact(
        frame([(1, "a@b.org SSN 078-05-1120")], TEXTS_DDL)
    )
    assert rows(redacted_df) == [(1, "<EMAIL> SSN 078-05-1120")]


def test_boosted_trees_learn_feature_interaction_and_are_calibrated():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 4, (9_000, 3)).astype(np.float32)
    true_probs = np.where((features[:, 0] > 1) & (features[:, 1] < 3), 0.9, 0.2)
    labels = rng.random(len(true_probs)) < true_probs
    model = fit_boosted_trees(features[:6_000], labels[:6_000], trees=3, depth=2)
    assert np.abs(model.probabilities(features) - true_probs).mean() > 0.05
    assert (
        np.abs(
            model.calibrated(features[6_000:], labels[6_000:]).probabilities(features)
            - true_probs
        ).mean()
        < 0.02
    )
