"""Synthetic sentences with PII and hard negatives, used to train the span classifier.

Real PII can't be shipped as training data, so values are generated at random from format
templates. In a template, ``#`` is a digit, ``N`` a digit from 2 to 9, ``~`` a hexadecimal digit,
``^`` an uppercase letter or a digit from 2 to 7, ``*`` any letter or digit, ``&`` a word, ``%`` a
number up to 255, ``<`` a month and ``>`` a day.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from random import Random

from fundlake.llm.pii_spans import (
    CUES,
    NON_PII_CUES,
    KEY_PREFIXES,
    KINDS,
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)

Example = tuple[str, list[Span]]

# Formats that are PII regardless of context.
_UNAMBIGUOUS_FORMATS = {
    "email": [
        "&.&@&.&",
        "&é@&.&",
        "& [at] & [dot] &",
        "&(at)&.&",
        "&.## at & dot &",
        "& @ &.&",
    ],
    "ip": [
        "%.%.%.%",
        "2001:db8:~~~~::~~~",
        "fe80::~~~~:~~~:~~~~:~~~~",
        "2~~~" + ":~~~~" * 7,
    ],
    "card": [
        "4###############",
        "5###############",
        "4### #### #### ####",
        "5###-####-####-####",
        "4###.####.####.####",
        "37## ###### #####",
        "34#############",
    ],
    "phone": [
        "+1 (N##) N##-####",
        "+1 (###) ###-####",
        "+N# ## #### ####",
        "+N# ## ### ## ##",
        "+N##########",
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "0N ## ## ## ##",
        "0N# ### ## ##",
        "0N#/#######",
    ],
    "iban": [
        "DE00" + "#" * 18,
        "CH00 #### #### #### #### #",
        "GB00 ^^^^ #### #### #### ##",
    ],
    "ssn": ["###-##-####"],
    "secret": [
        *(prefix + "^" * 16 for prefix in KEY_PREFIXES if prefix.isupper()),
        *(prefix + "*" * 30 + "#" for prefix in KEY_PREFIXES if not prefix.isupper()),
    ],
}

# Formats that are PII only when preceded by a cue word.
_AMBIGUOUS_FORMATS = {
    "phone": ["N#########", "0##########", "N##-####", "N## N## ####"],
    "ssn": ["#########", "### ## ####"],
    "secret": [
        "~" * 18,
        "~" * 24,
        "~" * 32,
        "~" * 40,
        "~" * 64,
        "*" * 12,
        "*" * 24,
        "&##",
        "&#&!",
    ],
}

_NON_PII_FORMATS = [
    "20##-<->",
    ">.<.19##",
    "</>/20##",
    "20##-<-> <:>:>",
    "<:>:>",
    "19##-20##",
    "19## 19## 20##",
    "N ### ###",
    "N#.###.###",
    "N####.##",
    "N#.######",
    "#.#.#### (####)",
    "1#.#.#####.####",
    "978-#-###-#####-#",
    "978##########",
    "1############",
    "9###############",
    "% % % % % %",
    "#.## #.## #.## #.##",
    "N#(#) ###-###",
    "~~~~~~~~-~~~~-4~~~-~~~~-~~~~~~~~~~~~",
    "&-&-&-20##",
    "&_&_&_#",
    "https://&.&/&/N###",
    "AB## #### ####",
    "& at & dot",
    "&@#.#.#",
    "&",
    "&&&&",
]

_FORMAT_SYMBOLS = {
    "#": string.digits,
    "N": string.digits[2:],
    "~": string.hexdigits[:16],
    "^": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
    "%": [str(number) for number in range(256)],
    "<": [f"{month:02}" for month in range(1, 13)],
    ">": [f"{day:02}" for day in range(1, 29)],
}


class _ExampleGenerator(Random):
    def word(self) -> str:
        syllables = range(self.randint(1, 3))
        syllable_parts = ("bcdfghlmnprst", "aeiou", ["", "", "n", "r", "s", "nd", "ch"])
        return "".join(
            self.choice(options) for _ in syllables for options in syllable_parts
        )

    def value(self, template: str, kind: str | None = None) -> str:
        value = "".join(
            self.word() if s == "&" else self.choice(_FORMAT_SYMBOLS.get(s, s))
            for s in template
        )
        if kind == "card":
            candidates = (value[:-1] + digit for digit in string.digits)
            return next(
                card for card in candidates if passes_luhn(extract_digits(card))
            )
        if kind == "iban":
            return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
        return value

    def item(self) -> tuple[str, str, str | None]:
        """Generate a context prefix, a value, and its PII kind (None for a negative example)."""
        kind, draw = self.choice(KINDS), self.random()
        if draw < 0.3 and kind in _AMBIGUOUS_FORMATS:
            value = self.value(self.choice(_AMBIGUOUS_FORMATS[kind]))
            if draw < 0.15:
                return self.lead(CUES[kind]), value, kind
        elif draw < 0.6:
            prefix = self.choice(
                ["", "", self.lead(CUES[kind]), self.lead(self.word())]
            )
            return (
                prefix,
                self.value(self.choice(_UNAMBIGUOUS_FORMATS[kind]), kind),
                kind,
            )
        elif draw < 0.65:
            card = self.value(self.choice(_UNAMBIGUOUS_FORMATS["card"]), "card")
            value = card[:-1] + self.choice(string.digits.replace(card[-1], ""))
        elif draw < 0.68:
            value = self.value("&&&&").upper()
        else:
            value = self.value(self.choice(_NON_PII_FORMATS))
        return (
            self.choice(["", self.lead(NON_PII_CUES), self.lead(self.word())]),
            value,
            None,
        )

    def lead(self, cues: str) -> str:
        cue = self.choice([str.lower, str.lower, str.title, str.upper])(
            self.choice(cues.split())
        )
        return cue + self.choice([" ", " ", ": ", "=", ' = "', f" {self.word()} "])

    def example(self) -> Example:
        text, spans = "", []
        for _ in range(self.randint(1, 3)):
            prefix, value, kind = self.item()
            text += (
                "".join(f"{self.word()} " for _ in range(self.choice([0, 0, 4, 6])))
                + prefix
            )
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + ('"' if prefix.endswith('"') else "")
            text += self.choice([" ", " ", " ", ", ", ". ", "\n"])
        return text, spans


def generate_synthetic_examples(count: int, seed: int = 0) -> Iterator[Example]:
    """Generate short texts, each annotated with its PII spans."""
    generator = _ExampleGenerator(seed)
    return (generator.example() for _ in range(count))
