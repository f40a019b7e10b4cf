"""Synthetic training data for an unlabelled corpus: fake PII and hard negatives, mixed with words from the corpus."""

import random
import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.pii_candidates import CONTEXT_KEYWORDS, Span, luhn_remainder

# Format templates for each type. Placeholders: # is a digit, N a digit from 2 to 9, H four hex digits, O a number
# up to 255, Y a year, M a month or day, W a word from the corpus and T a top-level domain.
_FORMATS = {
    "email": (
        *(
            "W@W.T",
            "W.W@W.T",
            "W.##@W#.W.T",
            "W_W@W-W.T",
            "W @ W.T",
            "W [at] W [dot] T",
            "W.W[at]W[dot]T",
        ),
        *(
            "W(at)W.T",
            "W (at) W (dot) T",
            "W at W dot T",
            "W dot W at W dot T",
            "W AT W DOT T",
            "W@W[.]T",
        ),
    ),
    "ip": (
        "O.O.O.O",
        "O[.]O[.]O[.]O",
        "O.O.O[.]O",
        "O dot O dot O dot O",
        "H:H:H:H:H:H:H:H",
        "H:H::H:H",
        "H:H:H::#",
    ),
    "card": (
        *(
            "N###############",
            "N### #### #### ####",
            "N###-####-####-####",
            "N###.####.####.####",
        ),
        *(
            "N### - #### - #### - ####",
            "N###/####/####/####",
            "3### ###### #####",
            "3##############",
        ),
    ),
    "phone": (
        *(
            "+1 (N##) N##-####",
            "+1-N##-N##-####",
            "+N# ## #### ####",
            "+N# ### #######",
            "+N###########",
        ),
        *(
            "+N# (0)## #######",
            "(N##) N##-####",
            "N##-N##-####",
            "N##.N##.####",
            "1-N##-N##-####",
            "0N# #### ####",
        ),
        *(
            "0N ## ## ## ##",
            "0N.##.##.##.##",
            "0N#/#######",
            "(0N#) #######",
            "0N### ######",
        ),
    ),
    "harmless": (
        *(
            "Y-M-M",
            "M.M.Y",
            "M/M/Y",
            "Y-M-M M:M:M",
            "M:M:M",
            "Y-Y",
            "(Y-Y)",
            "Y Y Y",
            "(Y) ###-###",
            "N.#.#.####",
        ),
        *(
            "N ### ###",
            "N#.###.###",
            "N ### ### ###",
            "N####.##",
            "N#.######",
            "0.########",
            "O O O O",
            "M M M M M",
        ),
        *(
            "978-#-###-#####-#",
            "N######",
            "N#########",
            "1############",
            "N####-####",
            "N##.9##.O.O",
        ),
        *(
            "N###############",
            "N###############",
            "N### #### #### ####",
            "N###-####-####-####",
        ),
        *(
            "W at W.T",
            "W at W.W",
            "W::W",
            "##:##:#",
            "HHHHHHHHHH",
            "W0N##########W",
            "W0########W",
        ),
    ),
}
_SAMPLING_WEIGHTS = {"email": 2, "ip": 1, "card": 2, "phone": 3, "harmless": 6}
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "de", "fr", "es", "co.uk")
_KEYWORD_SEPARATORS = (" ", ": ", " is ", " no. ", "=")
_VALUE_SEPARATORS = (" ", " ", " ", ". ", ", ", "\n", ".\n", "; ", "! ", "* ")
_FALLBACK_WORDS = ("the", "river", "und", "maison", "Plaza", "north", "été", "stone")

_WORD = re.compile(r"[^\W\d_]{1,20}")
_MAX_SAMPLE_BYTES = 2000


class Example(NamedTuple):
    """A short text labelled with all of its PII spans."""

    text: str
    spans: list[Span]


def generate_synthetic_examples(
    docs: DataFrame, count: int = 6000, sample_documents: int = 200, seed: int = 0
) -> list[Example]:
    """Generate `count` examples using words from at most `sample_documents` short documents, sampled by hash."""
    short_docs = docs.select("text").filter(F.octet_length("text") <= _MAX_SAMPLE_BYTES)
    sample = (
        short_docs.orderBy(F.xxhash64("text"), "text").limit(sample_documents).collect()
    )
    words = [
        *_FALLBACK_WORDS,
        *(word for (text,) in sample for word in _WORD.findall(text)),
    ]
    rng = random.Random(seed)
    return [_generate_example(rng, words) for _ in range(count)]


def _generate_example(rng: random.Random, words: list[str]) -> Example:
    text, spans = "", []
    for kind, segment in _generate_segments(rng, words):
        if kind != "harmless":
            spans.append(Span(kind, len(text), len(text) + len(segment)))
        text += segment
    return Example(text, spans)


def _generate_segments(
    rng: random.Random, words: list[str]
) -> Iterator[tuple[str, str]]:
    """Yield (kind, text) segments: filler, one or two consecutive values with optional keywords, then more filler."""
    for word in rng.choices(words, k=rng.randrange(5)):
        yield "harmless", word + rng.choice(_VALUE_SEPARATORS)
    for kind in rng.choices(
        list(_SAMPLING_WEIGHTS),
        list(_SAMPLING_WEIGHTS.values()),
        k=rng.choice((1, 1, 1, 2)),
    ):
        if rng.random() < 0.3:
            yield "harmless", rng.choice(CONTEXT_KEYWORDS[kind]) + rng.choice(
                _KEYWORD_SEPARATORS
            )
        yield kind, _value(rng, kind, words)
        yield "harmless", rng.choice(_VALUE_SEPARATORS)
    yield "harmless", " ".join(rng.choices(words, k=rng.randrange(3)))


def _value(rng: random.Random, kind: str, words: list[str]) -> str:
    generators = {
        "#": lambda: rng.randrange(10),
        "N": lambda: rng.randrange(2, 10),
        "H": lambda: f"{rng.getrandbits(16):x}",
        "O": lambda: rng.randrange(256),
        "Y": lambda: rng.randrange(1950, 2040),
        "M": lambda: f"{rng.randrange(1, 29):02}",
        "W": lambda: rng.choice(words),
        "T": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
    }
    template = rng.choice(_FORMATS[kind])
    value = re.sub(
        r"AT|DOT|.",
        lambda match: (
            str(generators[match[0]]()) if match[0] in generators else match[0]
        ),
        template,
    )
    digits = re.sub("[^0-9]", "", value)
    if kind == "card" or (kind == "harmless" and len(digits) >= 13):
        check_digit = -luhn_remainder(digits[:-1] + "0") + (
            0 if kind == "card" else rng.randrange(1, 10)
        )
        return value[:-1] + str(check_digit % 10)
    return value
