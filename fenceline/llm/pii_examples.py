"""Synthetic labelled sentences for training the PII detector when no annotated data is available.

All values are randomly generated; none comes from a real person. In a format template, ``#`` is any digit, ``N`` is
a digit from 2 to 9, ``x`` is a hexadecimal digit and ``W`` is an uppercase letter.
"""

import string
from collections.abc import Iterator, Sequence
from random import Random

from fenceline.llm.pii_candidates import (
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)

_PLACEHOLDER_CHARS = {
    "#": string.digits,
    "N": "23456789",
    "x": "0123456789abcdef",
    "W": string.ascii_uppercase,
}

_CARD_FORMATS = (
    "4###############",
    "4############",
    "5###############",
    "37#############",
    "6011############",
    "2### #### #### ####",
    "4### #### #### ####",
    "5###-####-####-####",
    "34## ###### #####",
)
_IBAN_FORMATS = (
    "DE00 #### #### #### #### ##",
    "ES00 #### #### #### #### ####",
    "FR00#######################",
    "GB00 WWWW #### #### #### ##",
    "IE00WWWW##############",
)

# Maps each kind to (unambiguous formats, formats that need a context cue, context cues).
_PII_FORMATS = {
    "bankcard": (
        _CARD_FORMATS,
        (),
        ("card", "Visa", "card number:", "paid by Amex", "Karte", "tarjeta"),
    ),
    "telephone": (
        (
            "(###) N##-####",
            "N##-N##-####",
            "N##.N##.####",
            "+1 (###) N##-####",
            "(0##) #### ####",
            "0## #### ####",
        ),
        ("N##N######", "N## N## ####", "0###/#######", "0##########"),
        (
            "call",
            "Tel.",
            "phone:",
            "mobile",
            "reach me on",
            "fax",
            "Telefon",
            "my phone number is",
        ),
    ),
    "ssn": (
        ("1##-N#-N###", "5##-#N-###N", "07#-#N-#N##"),
        ("4##N#N###", "2## N# N###"),
        ("SSN", "social security no."),
    ),
    "iban": (_IBAN_FORMATS, (), ("IBAN", "account", "Konto:")),
    "ipv6": (
        (
            "2xxx:xxxx:xxxx:xxxx:xxxx:xxxx:xxxx:xxxx",
            "2xxx:xxx::xxxx:x",
            "2xxx:xxx:xx::x",
        ),
        (),
        ("IP", "client"),
    ),
    "mailbox": (
        (
            "{} [at] {} [dot] com",
            "{}(at){}(dot)org",
            "{} at {} dot com",
            "{} AT {} DOT de",
        ),
        (),
        ("email", "write"),
    ),
}

# Negative examples: values that resemble PII but are ruled out by their checksum, format or preceding words.
_NEGATIVE_FORMATS = (
    *(*_CARD_FORMATS, *_IBAN_FORMATS, "################", "000-##-####", "9##-##-####"),
    *(
        "N########",
        "N#########",
        "16########",
        "17###########",
        "#.###########",
        "$N########",
    ),
    *(
        "978##########",
        "978-#-###-#####-#",
        "##-###-###-####-##",
        "1#:##:##",
        "xx:xx:xx:xx:xx:xx",
    ),
    *("19## 19## 20## 20##", "### ### #### ### ## ####", "look at the dot product"),
)
_NON_PII_CUES = (
    "order",
    "invoice no.",
    "ISBN",
    "serial",
    "part number",
    "tracking",
    "ref:",
    "timestamp",
    "ticket",
    "id",
)
_HARD_NEGATIVE_FORMATS = (
    "N##-N##-####",
    "N##N######",
    "1##-N#-N###",
    "N########",
    "N## N## ####",
)
_ADJACENT_VALUE_FORMATS = ("################", "1#.N#.1##.N#", "20##", "N#")
_FILLER_WORDS = "the a of and to in is was for on with please see our their new last und der de la que el note then".split()


def generate_labelled_sentences(
    count: int, seed: int
) -> Iterator[tuple[str, list[Span]]]:
    """Yield sentences with their PII spans. About half are negative examples with a non-PII value instead."""
    rng = Random(seed)
    for _ in range(count):
        kind, cue, value = (
            _generate_positive_example(rng)
            if rng.random() < 0.5
            else _generate_negative_example(rng)
        )
        words_before, words_after = (
            rng.choices(_FILLER_WORDS, k=rng.randrange(5)) for _ in range(2)
        )
        if rng.random() < 0.15:
            words_before.append(_generate_non_pii_value(_ADJACENT_VALUE_FORMATS, rng))
        if rng.random() < 0.15:
            words_after.insert(0, _generate_non_pii_value(_ADJACENT_VALUE_FORMATS, rng))
        prefix = "".join(word + " " for word in [*words_before, cue] if word)
        text = " ".join([prefix + value + rng.choice(["", "", ",", "."]), *words_after])
        yield text, [Span(kind, len(prefix), len(prefix) + len(value))] if kind else []


def _fill_placeholders(template: str, rng: Random) -> str:
    return "".join(rng.choice(_PLACEHOLDER_CHARS.get(char, char)) for char in template)


def _generate_non_pii_value(templates: Sequence[str], rng: Random) -> str:
    """Generate a value from one of the templates, retrying if it happens to be a valid card number."""
    template = rng.choice(templates)
    while True:
        value = _fill_placeholders(template, rng)
        if len(extract_digits(value)) < 13 or not passes_luhn(extract_digits(value)):
            return value


def _generate_positive_example(rng: Random) -> tuple[str, str, str]:
    kind = rng.choice(list(_PII_FORMATS))
    unambiguous_formats, ambiguous_formats, cues = _PII_FORMATS[kind]
    template = rng.choice(unambiguous_formats + ambiguous_formats)
    name, surname, host = (
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(3)
    )
    value = _fill_placeholders(template, rng).format(
        rng.choice([name, f"{name}.{surname}"]), host
    )
    if kind == "bankcard":
        value = next(
            value[:-1] + check_digit
            for check_digit in string.digits
            if passes_luhn(extract_digits(value[:-1] + check_digit))
        )
    if kind == "iban":
        value = f"{value[:2]}{98 - iban_remainder(value):02d}{value[4:]}"
    return (
        kind,
        rng.choice(cues) if template in ambiguous_formats or rng.random() < 0.4 else "",
        value,
    )


def _generate_negative_example(rng: Random) -> tuple[None, str, str]:
    if rng.random() < 0.3:
        return (
            None,
            rng.choice(_NON_PII_CUES),
            _fill_placeholders(rng.choice(_HARD_NEGATIVE_FORMATS), rng),
        )
    return (
        None,
        rng.choice(_NON_PII_CUES) if rng.random() < 0.3 else "",
        _generate_non_pii_value(_NEGATIVE_FORMATS, rng),
    )
