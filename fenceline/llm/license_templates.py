"""Name and text templates for common licences, and a generator of synthetic training paragraphs."""

import string
from collections.abc import Iterator, Sequence
from random import Random
from typing import NamedTuple

# Class labels in addition to the licence families: no licence, and a licence outside the known families.
NONE, UNKNOWN = "none", "unknown"


class LicenseTemplate(NamedTuple):
    family: str
    license: str
    text: str


_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Family -> licence -> names and distinctive sentences. Licences use their SPDX identifier if the text gives a version.
_LICENSE_TEXTS = {
    "apache": {
        "Apache": ["Apache License", "Apache Software License"],
        "Apache-2.0": [
            "Apache License, Version 2.0",
            "Apache License 2.0",
            "Apache-2.0",
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0.",
        ],
    },
    "mit": {
        "MIT": [
            "MIT License",
            "MIT Licence",
            "SPDX-License-Identifier: MIT.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
            "The above copyright notice and this permission notice shall be included in all copies.",
        ],
    },
    "bsd": {
        "BSD": [
            "BSD License",
            "BSD-style license",
            "Redistribution and use in source and binary forms, with or without modification, are permitted.",
        ],
        "BSD-2-Clause": ["BSD 2-Clause", "Simplified BSD License"],
        "BSD-3-Clause": [
            "BSD 3-Clause",
            "New BSD License",
            "Nor the names of its contributors may be used to endorse or promote products derived from this software.",
        ],
    },
    "gpl": {
        "GPL": ["GNU General Public License", "GNU GPL"],
        "GPL-2.0": [
            "GNU General Public License, version 2",
            "GPL-2.0",
            "GPLv2",
            "GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
        ],
        "GPL-3.0": [
            "GNU General Public License, version 3",
            "GPL-3.0",
            "GPLv3",
            "GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
        ],
    },
    "lgpl": {
        "LGPL": [
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "GNU LGPL",
        ],
        "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPL-2.1"],
        "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL-3.0"],
    },
    "agpl": {"AGPL-3.0": ["GNU Affero General Public License", "GNU AGPL", "AGPL-3.0"]},
    "mpl": {
        "MPL": ["Mozilla Public License"],
        "MPL-2.0": [
            "Mozilla Public License 2.0",
            "MPL-2.0",
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ],
    },
    "creative-commons": {
        f"CC-{terms} {version}".strip().replace(" ", "-"): [
            f"CC {terms} {version}",
            f"Creative Commons {name} {version}",
        ]
        for terms, name in _CREATIVE_COMMONS.items()
        for version in ("", "4.0")
    },
    "public-domain": {
        "CC0-1.0": ["CC0 1.0", "Creative Commons Zero"],
        "Unlicense": [
            "Unlicense",
            "This is free and unencumbered software released into the public domain.",
        ],
        "public-domain": [
            "This work is in the public domain.",
            "Dedicated to the public domain.",
        ],
    },
    "proprietary": {
        "proprietary": [
            "All rights reserved.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
            "No part of this publication may be reproduced without the prior written permission of the publisher.",
        ],
    },
}

FAMILIES = tuple(_LICENSE_TEXTS)
TEMPLATES = tuple(
    LicenseTemplate(family, name, text.strip())
    for family, licenses in _LICENSE_TEXTS.items()
    for name, texts in licenses.items()
    for text in texts
)

# Format strings that wrap a licence name in a notice. Templates that end in a full stop are used as is.
NOTICE_FORMATS = (
    "Licensed under the {}.",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This work is licensed under a {} International License.",
    "Distributed under the terms of the {}.",
    "The text is available under the {} licence.",
    "Use of this source code is governed by the {} that can be found in the LICENSE file.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {}.",
    "Licensed under the {}; you may not use this file except in compliance with the License.",
    "SPDX-License-Identifier: {}",
    "License: {}",
)

# Format strings for the names of unknown licences, filled in with a random word.
UNKNOWN_LICENSE_FORMATS = (
    "{} License",
    "{} Public License",
    "{} License, Version 2.0",
    "{} Software License 1.0",
    "{} General License, version 3",
    "{} 4.0",
    "{}",
)

# Hard negatives: sentences that use licence vocabulary but are not notices.
NEGATIVE_SENTENCES = (
    "They studied at MIT and later worked for the general public.",
    "You need a license to drive, and a fishing licence is available at the office.",
    "Version 2.0 of the Apache web server was released in the spring.",
    "The software runs under BSD and under GNU systems, in version 3 or 4.0.",
    "All seats are reserved, and the rights of all passengers are the same.",
    "The House of Commons praised the creative work of the foundation.",
    "Permission was granted to copy the file free of charge.",
    "Mozilla has registered a new domain for the public.",
    "The prisoners were released under the terms of the treaty.",
    "This source of water is distributed under the streets by a licensed firm.",
)


def generate_labelled_paragraphs(
    prose: Sequence[str], examples_per_class: int, seed: int
) -> Iterator[tuple[str, str]]:
    """Yield (paragraph, label) pairs. Longer notices get word dropout, and half of all notices get a prose prefix."""
    rng, prose = Random(seed), [*prose, *NEGATIVE_SENTENCES]

    def make_paragraph(license_text: str) -> str:
        notice = (
            license_text
            if license_text.endswith(".")
            else rng.choice(NOTICE_FORMATS).format(license_text)
        )
        words = notice.split()
        sampled_words = [
            word for word in words if len(words) < 10 or rng.random() > 0.05
        ]
        return " ".join([rng.choice(["", rng.choice(prose)]), *sampled_words])

    for _ in range(examples_per_class):
        for family in FAMILIES:
            yield make_paragraph(
                rng.choice(
                    [
                        template.text
                        for template in TEMPLATES
                        if template.family == family
                    ]
                )
            ), family
        for _ in range(2):
            name = "".join(rng.choices(string.ascii_lowercase, k=7))
            yield make_paragraph(
                rng.choice(UNKNOWN_LICENSE_FORMATS).format(name)
            ), UNKNOWN
            yield rng.choice(prose), NONE
        yield " ".join(rng.choices(prose, k=5)), NONE
        yield " ".join(rng.choice(prose).split()[: rng.randrange(6)]), NONE
        yield rng.choice(NEGATIVE_SENTENCES), NONE
