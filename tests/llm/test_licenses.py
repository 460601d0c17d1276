from random import Random

import pytest

from fenceline.llm.license_templates import TEMPLATES, generate_labelled_paragraphs
from fenceline.llm.licenses import fit_license_scanner
from tests.llm.corpus import TEXTS_DDL, generate_text, with_conflicting_columns
from tests.support import rows

WRAPPED_HEADER = """Some tool
=========

# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public
# License as published by the Free Software Foundation; either version 2 of the
# License, or (at your option) any later version.
"""


@pytest.fixture(scope="module")
def scanner(frame):
    rng = Random(0)
    texts = [
        f"{generate_text(rng, 30)} of the {generate_text(rng, 9)}.\nAll rights reserved."
        for _ in range(50)
    ]
    return fit_license_scanner(
        with_conflicting_columns(frame(enumerate([*texts, None, ""]), TEXTS_DDL))
    )


def notices(scanner, frame, texts) -> list[list[tuple]]:
    scanned = sorted(scanner.scan(frame(enumerate(texts), TEXTS_DDL)).collect())
    return [
        [(notice.line, notice.family, notice.license) for notice in row.license_notices]
        for row in scanned
    ]


def test_every_template_matches_its_own_license(scanner, frame):
    detected = notices(
        scanner,
        frame,
        [f"We share this under: {template.text}" for template in TEMPLATES],
    )
    assert detected == [
        [(1, template.family, template.license)] for template in TEMPLATES
    ]


def test_notices_report_line_number_and_license_or_unknown(scanner, frame):
    long_text = generate_text(Random(1), 100_000)
    cases = {
        WRAPPED_HEADER: [(4, "gpl", "GPL-2.0")],
        "Hello.\r\nRELEASED UNDER THE MIT LICENSE!\nLicensed under CC BY-NC 3.0.": [
            (2, "mit", "MIT"),
            (3, "creative-commons", "CC-BY-NC"),
        ],
        f"{long_text} licensed under the Apache License, Version 2.0 {long_text}": [
            (1, "apache", "Apache-2.0")
        ],
        "Line.\n" * 3_000
        + "All rights reserved.": [(3_001, "proprietary", "proprietary")],
        "Licensed under the Eclipse Public License, Version 2.0.": [
            (1, "unknown", None)
        ],
        "Released under the ISC License.": [(1, "unknown", None)],
        "The general public may visit MIT, where Apache helicopters are studied.": [],
    }
    assert notices(scanner, frame, cases) == list(cases.values())


def test_detects_two_licenses_in_one_paragraph(scanner, frame):
    [detected] = notices(
        scanner,
        frame,
        ["Licensed under the MIT License or the Apache License, Version 2.0."],
    )
    assert sorted(detected) == [(1, "apache", "Apache-2.0"), (1, "mit", "MIT")]


def test_classifies_unseen_paragraphs_accurately(scanner, frame):
    rng = Random(2)
    texts, labels = zip(
        *generate_labelled_paragraphs(
            [generate_text(rng, 50, "south") for _ in range(30)], 30, seed=2
        ),
        strict=True,
    )
    predictions = [
        doc_notices[0][1] if doc_notices else "none"
        for doc_notices in notices(scanner, frame, texts)
    ]
    assert sum(map(str.__eq__, predictions, labels)) >= 0.93 * len(labels)


def test_handles_edge_case_rows_and_empty_tables(frame):
    scanner = fit_license_scanner(frame([], TEXTS_DDL))
    records = [
        (None, None),
        (1, ""),
        (2, "\n\n"),
        (3, "License: GPLv3"),
        (3, "License: GPLv3"),
    ]
    df = with_conflicting_columns(frame(records, TEXTS_DDL), "license_notices")
    assert scanner.scan(df).columns == df.columns
    assert [
        row[1]
        for row in rows(scanner.scan(df).select("doc_id", "license_notices.license"))
    ] == [
        *([[]] * 3),
        *([["GPL-3.0"]] * 2),
    ]
    assert notices(scanner, frame, []) == []
