"""Locate possible PII in text: strict detection rules, high-recall candidate generators and candidate features."""

import ipaddress
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple


class Span(NamedTuple):
    """A range of text, measured in code points. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    doubled = digits[-2::-2].translate(str.maketrans("0123456789", "0246813579"))
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


def iban_remainder(value: str) -> int:
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _is_ip(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def _is_card(value: str) -> bool:
    return 16 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_ssn(value: str) -> bool:
    return not re.match("000|666|9|...00|.....0000", extract_digits(value))


def _is_ipv6(value: str) -> bool:
    try:
        return not ipaddress.IPv6Address(value).is_reserved
    except ValueError:
        return False


@dataclass(frozen=True)
class DetectionRule:
    """A strict rule: each leftmost, non-overlapping match of the pattern that passes validation is treated as PII.

    ``run`` is the character class repeated at the start of the pattern. A search that fails at the start of such a
    run is not retried inside it, since that would take quadratic time and find no additional matches.
    """

    kind: str
    pattern: str
    is_valid: Callable[[str], bool]
    run: str = ""

    @cached_property
    def _searches(self) -> tuple[re.Pattern, re.Pattern]:
        return re.compile(self.pattern), re.compile(
            f"(?<!{self.run}){self.pattern}" if self.run else self.pattern
        )

    def spans(self, text: str) -> Iterator[Span]:
        (match_regex, search_regex), position = self._searches, 0
        while match := match_regex.match(text, position) or search_regex.search(
            text, position
        ):
            position = match.end()
            if self.is_valid(match[0]):
                yield Span(self.kind, *match.span())


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates a candidate for each match at the start of a word, both with and without the match's last word.

    ``is_valid`` is only used as a model feature and does not filter candidates.
    """

    kind: str
    pattern: str
    is_valid: Callable[[str], bool]

    @cached_property
    def _search(self) -> re.Pattern:
        return re.compile(f"(?<![0-9A-Za-z])(?=({self.pattern})(?![0-9A-Za-z]))")

    def spans(self, text: str) -> Iterator[Span]:
        for match in self._search.finditer(text):
            yield Span(self.kind, *match.span(1))
            if re.fullmatch(self.pattern, prefix := match[1].rpartition(" ")[0]):
                yield Span(self.kind, match.start(), match.start() + len(prefix))


RULES = (
    DetectionRule(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        bool,
        run="[A-Za-z0-9._%+-]",
    ),
    DetectionRule("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", _is_ip, run="[0-9]"),
    DetectionRule("card", r"[0-9]([ -]?[0-9])+", _is_card),
    DetectionRule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
)

_AT = r"(?: ?[\[(](?:at|AT)[\])] ?| at | AT | @ )"
_DOT = r"(?: ?[\[(](?:dot|DOT)[\])] ?| dot | DOT )"
_USERNAME_PATTERN = "[A-Za-z0-9][A-Za-z0-9._-]{0,40}"

GENERATORS = (
    CandidateGenerator(
        "bankcard",
        r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}",
        lambda value: passes_luhn(extract_digits(value)),
    ),
    CandidateGenerator(
        "telephone",
        r"(?:\+[0-9]{1,3} )?(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-]?)[0-9]{3,4}[ .-]?[0-9]{4}",
        lambda value: 10 <= len(extract_digits(value)) <= 12,
    ),
    CandidateGenerator("ssn", r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}", _is_ssn),
    CandidateGenerator(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
        lambda value: iban_remainder(value) == 1,
    ),
    CandidateGenerator(
        "ipv6", r"[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}", _is_ipv6
    ),
    CandidateGenerator(
        "mailbox",
        f"{_USERNAME_PATTERN}{_AT}[A-Za-z0-9-]{{1,40}}(?:{_DOT}[A-Za-z]{{2,20}}){{1,3}}",
        lambda value: bool(
            re.search(r"\W(com|org|net|edu|gov|[a-z]{2})$", value.lower())
        ),
    ),
)

# Every rule and generator requires one of these, so texts without a match can be skipped.
PREFILTER_PATTERN = f"[0-9@:]|{_DOT}"

# Context keywords that make a number shortly after them more or less likely to be PII.
_PII_CUES = re.compile(
    r"\b(tel|t[eé]l[eé](phone|fono?)|phone|call|mobile|cell|fax|contact|reach|write|e?mail|card|visa|amex|carte|karte"
    r"|tarjeta|ssn|social security|iban|account|konto|address|ip|client)\b"
)
_NON_PII_CUES = re.compile(
    r"\b(order|invoice|isbn|serial|part|item|sku|tracking|ref|reference|version|build|timestamp|total|price|ticket"
    r"|patent|checksum|id|population|bytes)\b"
)
_CONTEXT_CHARS = 32


def extract_candidate_features(
    text: str, span: Span, generator: CandidateGenerator
) -> list[float]:
    """Return features that describe a candidate's format and surrounding context."""
    value = text[span.start : span.end]
    left_context = text[max(0, span.start - _CONTEXT_CHARS) : span.start].lower()
    right_context = text[span.end : span.end + 2]
    groups = re.findall("[0-9A-Za-z]+", value)
    digits = extract_digits(value)
    return [
        *(generator is other for other in GENERATORS),
        generator.is_valid(value),
        len(digits),
        len(set(digits)),
        int(digits[:1] or -1),
        len(groups),
        len(groups[0]),
        *(char in value for char in " -.([+"),
        bool(re.search(r"[0-9a-z][._:/-]+\Z|[$€£#=]\Z", left_context)),
        bool(re.search(r"[0-9)] \Z", left_context)),
        bool(re.match("[.,:/-][0-9A-Za-z]", right_context)),
        bool(re.match(" [0-9]", right_context)),
        *(
            _distance_to_last_cue(cues, left_context)
            for cues in (_PII_CUES, _NON_PII_CUES)
        ),
    ]


def _distance_to_last_cue(cues: re.Pattern, left_context: str) -> int:
    return min(
        (len(left_context) - match.end() for match in cues.finditer(left_context)),
        default=_CONTEXT_CHARS,
    )


NUM_FEATURES = len(
    extract_candidate_features("0" * 13, Span("bankcard", 0, 13), GENERATORS[0])
)
