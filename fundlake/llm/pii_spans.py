"""Strict and candidate PII span detection, and feature extraction for the span classifier.

Every search in this module runs in time linear in the length of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STRICT_KINDS, "iban", "ssn", "secret")

# A text that doesn't match this RE2 pattern has no strict or candidate spans.
PREFILTER_PATTERN = r"[0-9@=:]|[\[(](dot|at)[\])]| dot |[A-Z]{16}"


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]+", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = digits[-2::-2].translate(str.maketrans("0123456789", "0246813579"))
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the IBAN's mod-97 remainder, which is 1 if the check digits are valid."""
    normalized = iban.replace(" ", "")
    return (
        int("".join(str(int(symbol, 36)) for symbol in normalized[4:] + normalized[:4]))
        % 97
    )


def _are_octets(groups: list[str]) -> bool:
    return all(
        len(group := part.lstrip("0")) <= 3 and int(group or 0) <= 255
        for part in groups
    )


def _is_card(text: str) -> bool:
    return 16 <= len(digits := extract_digits(text)) <= 19 and passes_luhn(digits)


# Formats that are always PII, as (pattern, validator) pairs. A match counts only if group 1 matched.
# Otherwise it just consumes the run, so the regex isn't retried from every character in it.
_STRICT_RULES = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        bool,
    ),
    "ip": (
        re.compile(r"[0-9]++((?:\.[0-9]++){3})?"),
        lambda ip: _are_octets(ip.split(".")),
    ),
    "card": (re.compile(r"[0-9]((?:[ -]?[0-9])++)"), _is_card),
    "phone": (
        re.compile(r"\+[0-9]([ ().0-9-]+[0-9])"),
        lambda tel: 8 <= len(extract_digits(tel)) <= 15,
    ),
}


def find_strict_spans(text: str) -> list[Span]:
    """Return the validated leftmost matches of each strict format, ordered by kind and start."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _STRICT_RULES.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if match[1] and is_valid(match[0])
    ]


_AT = r"(?: ?@ ?| ?[\[(]at[\])] ?)"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
_LOOSE_PATTERNS = (
    ("email", rf"(?<![\w.%+-])([\w.%+-]++{_AT}[\w-]++(?:(?:\.|{_DOT})[\w-]++){{1,6}})"),
    ("email", rf"(?<![\w.%+-])([\w.%+-]++ at [\w-]++(?:{_DOT}[\w-]++){{1,6}})"),
    ("ip", r"(?<![\w:])((?:[0-9a-fA-F]{0,4}+:){2,7}[0-9a-fA-F]{1,4})(?![\w:])"),
    ("iban", r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"),
    ("secret", r"(?a)(?<![\w/+-])(?=[A-Z]{16}|[A-Za-z_/+-]*+\d)([\w/+-]{16,}+={0,2})"),
    ("secret", r"""[=:] ?["']?+([^\s"',;]{6,}+)"""),
)
_CANDIDATE_REGEXES = [(kind, re.compile(pattern)) for kind, pattern in _LOOSE_PATTERNS]
_NUMBER_RUN = re.compile(r"[+(]?[0-9]++(?:[ ()./-]{1,2}[0-9]++)*+")
_NUMBER_GROUP = re.compile(r"[+(]?([0-9]++)")
_MAX_GROUPS = 6

# Allowed digit counts for each numeric PII kind.
_DIGIT_COUNTS = {
    "ip": range(4, 13),
    "card": range(13, 20),
    "phone": range(7, 16),
    "ssn": range(9, 10),
}


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield all candidate PII spans. Most are false positives, and many overlap."""
    for kind, pattern in _CANDIDATE_REGEXES:
        yield from (Span(kind, *match.span(1)) for match in pattern.finditer(text))
    for run in _NUMBER_RUN.finditer(text):
        groups = list(_NUMBER_GROUP.finditer(text, *run.span()))
        for i, first in enumerate(groups):
            num_digits = 0
            for num_groups, last in enumerate(groups[i : i + _MAX_GROUPS], 1):
                num_digits += len(last[1])
                for kind, allowed_counts in _DIGIT_COUNTS.items():
                    if num_digits in allowed_counts and (
                        kind != "ip" or num_groups == 4
                    ):
                        yield Span(kind, first.start(), last.end())


# Cue words that tend to precede each PII kind, in English, German, French and Spanish.
CUES = {
    "email": "email e-mail mail contact write reach courriel correo",
    "ip": "ip ipv6 host server address login client adresse",
    "card": "card visa mastercard amex payment karte carte tarjeta",
    "phone": "phone tel call mobile fax cell telefon téléphone teléfono",
    "iban": "iban account transfer konto compte cuenta",
    "ssn": "ssn security taxpayer",
    "secret": "password passwd pwd token secret key apikey bearer passwort contraseña",
}
NON_PII_CUES = (
    "order invoice isbn version commit sha checksum total serial ref build page id date"
)

# Access key prefixes of widely used services.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "ghp_",
    "gho_",
    "sk_live_",
    "sk-",
    "xoxb-",
    "AIza",
    "eyJ",
)

_CUE_SETS = {kind: frozenset(words.split()) for kind, words in CUES.items()}
_NON_PII_CUE_SET = frozenset(NON_PII_CUES.split())
_CONTEXT_LETTERS, _CONTEXT_WORDS = 48, 4
_DATE = re.compile(
    r"(?:19|20)\d\d(?:[./-][0-3]\d){2}|\b(?:[0-3]?\d[./-]){2}(?:19|20)\d\d"
)


def _character_class(character: str) -> int:
    checks = (
        not character.strip(),
        character in "\"'",
        character in ".,;!?",
        character in "=:",
    )
    return next(
        (i for i, matched in enumerate(checks) if matched), 4 + character.isalnum()
    )


def features(text: str, span: Span) -> list[float]:
    """Return a feature vector describing a candidate's format and surrounding context."""
    kind, start, end = span
    value = text[start:end]
    before = text[max(start - _CONTEXT_LETTERS, 0) : start]
    after = text[end : end + 2]
    groups = re.findall("[0-9]+", value)
    digits = "".join(groups)
    lengths = [len(group) for group in groups] or [0]
    separators = re.findall("(?<=[0-9])[^0-9]++(?=[0-9])", value)
    context_words = re.findall(r"[^\W\d_]+", before.lower())[: -_CONTEXT_WORDS - 1 : -1]

    def get_cue_distance(cues: frozenset[str]) -> int:
        return next(
            (i for i, word in enumerate(context_words) if word in cues), _CONTEXT_WORDS
        )

    return [
        *(kind == other for other in KINDS),
        len(value),
        len(digits),
        sum(map(str.isupper, value)) / len(value),
        sum(map(str.islower, value)) / len(value),
        sum(map(value.lower().count, "aeiou")) / len(value),
        *map(value.count, " -./:@"),
        value.count("(") + 2 * value.count(")"),
        len(set(separators)),
        len(groups),
        *(lengths[0], lengths[-1], min(lengths), max(lengths)),
        int(digits[:1] or -1),
        value.startswith("+"),
        value.startswith(KEY_PREFIXES),
        not value.strip("0123456789abcdef"),
        kind == "card" and passes_luhn(digits),
        kind == "iban" and iban_remainder(value) == 1,
        kind == "ip" and _are_octets(groups),
        bool(_DATE.search(value)),
        _character_class(before[-1:]),
        _character_class(after[:1]),
        before[-2:-1].isdigit(),
        after[1:].isdigit(),
        before.rstrip(" \"'").endswith(("=", ":")),
        get_cue_distance(_CUE_SETS[kind]),
        get_cue_distance(_NON_PII_CUE_SET),
    ]
