"""Synthetic training examples for the PII tagger, for use when no annotated text is available.

Real corpus lines provide the background text. Synthetic names, addresses and numbers are injected after a cue phrase
that marks them as PII, and are often repeated without one. Similar values are injected unlabelled after neutral
phrases as hard negatives, forcing the tagger to learn the context and propagate it along the skip edges.
Some names and addresses are lower-cased, and some names are identifiable only from an email address.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

from chalkreel.llm.spans import Span

# Cue phrases that introduce PII, in English, Spanish, French and German.
_CUE_TEMPLATES = {
    "name": [
        "My name is {}",
        "my name is {}",
        "Name: {}",
        "Dear {},",
        "Regards, {}",
        "Sincerely, {}",
        "signed by {}",
        "written by {}",
        "please contact {}",
        "Patient: {}",
        "Mr. {}",
        "Mrs. {}",
        "Ms. {}",
        "Dr. {}",
        "Prof. {}",
        "Mr {}",
        "Dr {}",
        "me llamo {}",
        "Nombre: {}",
        "Sr. {}",
        "Sra. {}",
        "je m'appelle {}",
        "Monsieur {}",
        "Madame {}",
        "ich heiße {}",
        "Herr {}",
        "Frau {}",
    ],
    "address": [
        "I live at {}",
        "she lives at {}",
        "Address: {}",
        "my address is {}",
        "ship to {}",
        "Dirección: {}",
        "vivo en {}",
        "Adresse: {}",
        "j'habite au {}",
        "ich wohne in {}",
    ],
    "local_phone": [
        "Phone: {}",
        "phone {}",
        "Tel. {}",
        "Tel: {}",
        "Mobile: {}",
        "Fax: {}",
        "call me at {}",
        "call {}",
        "my phone number is {}",
        "Teléfono: {}",
        "Téléphone: {}",
        "Telefon: {}",
    ],
    "account": [
        "Account: {}",
        "account number {}",
        "IBAN {}",
        "IBAN: {}",
        "SSN {}",
        "SSN: {}",
        "my SSN is {}",
        "passport number {}",
        "Passport: {}",
        "tax id {}",
        "Cuenta: {}",
        "Compte: {}",
        "Konto: {}",
    ],
}
# Value formats: W is a capitalised word, A an upper-case letter and 9 a digit.
_VALUE_FORMATS = {
    "name": ["W", "W W", "W W", "W W", "W W W", "W W-W"],
    "address": [
        "99 W Street",
        "999 W Road",
        "9 W W Lane",
        "9999 W Drive",
        "Calle W 99",
        "99 Rue W",
        "W Straße 99",
    ],
    "local_phone": [
        "999-9999",
        "999-999-9999",
        "(999) 999-9999",
        "999 999 9999",
        "99999 999999",
        "99 99 99 99 99",
    ],
    "account": [
        "999-99-9999",
        "999999999",
        "9999999999",
        "A99999999",
        "AA999999999999999999",
        "AA99 9999 9999 9999",
    ],
}
# Neutral phrases that do not mark a value of the same format as PII.
_NEUTRAL_TEMPLATES = [
    "{}",
    "{}.",
    "then {} said",
    "and {},",
    "with {}",
    "in {}",
    "at {}",
    "to {}",
    "by {}",
    "it is {}",
    "the {}",
    "from {}.",
    "see {}",
    "Note: {}",
    "Total: {}",
    "version {}",
    "page {}",
    "number {}",
    "yes, {}",
    "so. {}",
    "\n{}",
]
# Fraction of examples that get an extra mention, keyed by (kind, is_pii, style).
_EXTRA_MENTION_RATES = {
    ("name", True, "lower case"): 0.12,
    ("address", True, "lower case"): 0.05,
    ("name", False, "lower case"): 0.15,
    ("name", True, "with mail"): 0.06,
}
# Names next to an email address: OWN is an address derived from the name, and ANY is an unrelated one.
_EMAIL_TEMPLATES = [
    "{} <OWN>",
    "{} <ANY>",
    "From: {} <ANY>",
    "{} (OWN)",
    "{}, OWN",
    "{} at OWN",
    "OWN ({})",
    "{}\nOWN",
]
# Only punctuation or a stop word marks the end of a lower-case name or address.
_SUFFIXES = [
    *".,.,\n",
    *(
        f" {word}"
        for word in "and and from who i is was at in for with y et und".split()
    ),
]
# Words that follow a cue phrase when it does not introduce PII.
_NON_PII_WORDS = "the the a not our us all your on in any home hand this".split()


def generate_synthetic_examples(
    lines: Sequence[str], count: int, seed: int
) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``count`` texts with the spans of their injected PII, reusing ``lines`` if there are too few."""
    rng = random.Random(seed)
    for line in islice(cycle(lines or [""]), count):
        # Add a line break, as single lines would never show the tagger an ordinary sentence starting after one.
        segments = [[(word, None)] for word in line.replace(". ", ".\n", 1).split(" ")]
        mention_specs = [
            (rng.choice([*_CUE_TEMPLATES, "name", "name"]), rng.random() < 0.5, "")
            for _ in range(rng.randint(1, 2))
        ]
        mention_specs += [
            spec for spec, rate in _EXTRA_MENTION_RATES.items() if rng.random() < rate
        ]
        for kind, is_pii, style in mention_specs:
            for template, value in _generate_mentions(rng, kind, is_pii, style):
                prefix, suffix = template.split("{}")
                segments.insert(
                    rng.randint(0, len(segments)),
                    [(prefix, None), (value, is_pii and kind), (suffix, None)],
                )

        text, spans = "", []
        for fragment, kind in (
            part for segment in segments for part in [*segment, (" ", None)]
        ):
            if kind:
                spans.append((kind, len(text), len(text) + len(fragment)))
            text += fragment
        yield text, spans


def _generate_mentions(
    rng: random.Random, kind: str, is_pii: bool, style: str
) -> Iterator[tuple[str, str]]:
    """Yield (template, value) for a synthetic value and up to four repeats, which may shorten a name to one word."""
    generators = {
        "W": lambda: _random_word(rng),
        "A": lambda: rng.choice(string.ascii_uppercase),
        "9": lambda: rng.choice(string.digits),
    }
    value = re.sub(
        "[WA9]", lambda match: generators[match[0]](), rng.choice(_VALUE_FORMATS[kind])
    )
    template = rng.choice(_CUE_TEMPLATES[kind] if is_pii else _NEUTRAL_TEMPLATES)
    suffix = rng.choice(["", "", ".", ","])
    if style == "lower case":
        if not is_pii:
            template = rng.choice(
                [*_CUE_TEMPLATES["name"], *_CUE_TEMPLATES["address"]]
            ).format(rng.choice(_NON_PII_WORDS) + " {}")
        template, value, suffix = (
            template.lower().rstrip(","),
            value.lower(),
            rng.choice(_SUFFIXES),
        )
    elif style == "with mail" and " " in value:
        matching_email, unrelated_email = (
            f"{local_part}@{_random_word(rng)}.example".lower()
            for local_part in (value.replace(" ", "."), _random_word(rng))
        )
        template = (
            rng.choice(_EMAIL_TEMPLATES)
            .replace("OWN", matching_email)
            .replace("ANY", unrelated_email)
        )
    yield template + suffix, value
    for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
        mention = (
            rng.choice(value.split())
            if kind == "name" and rng.random() < 0.6
            else value
        )
        yield rng.choice(["{}", rng.choice(_NEUTRAL_TEMPLATES)]), (
            mention.upper() if rng.random() < 0.1 else mention
        )


def _random_word(rng: random.Random) -> str:
    return "".join(
        rng.choices(string.ascii_lowercase, k=rng.randint(3, 10))
    ).capitalize()
