"""Generate training examples by injecting synthetic PII into an unlabelled corpus.

Each entity is introduced once and then repeated without a cue or with a typo, which trains the skip
edges. Hard negatives use the same cues and token shapes for places, things and common words.
Surnames and secrets are random strings, not real personal data.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import filterfalse
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from armsize.llm.pii_patterns import Span
from armsize.llm.pii_words import CUES, ORDINARY_WORDS

# (First-mention templates, repeat-mention templates) for each kind of entity. Each placeholder is
# filled with a cue or a synthetic value; those in _PLACEHOLDER_LABELS are labelled as PII.
_MENTION_TEMPLATES = (
    (
        (
            "{Title}. {First} {Last}",
            "{Title} {First} {Last}",
            "{Greeting} {First} {Last},",
            "{Closing},\n{First} {Last}\n",
            "{Closing}, {First} {Last}.",
            "\n{Name}: {First} {Last}\n",
            "{name} {copula} {First} {Last}",
            "{name} {First} {Last}.",
            "{first}.{last}@example.org",
        ),
        (
            "{First} {Last}",
            "{First}",
            "{Last}'s",
            "{word}. {Word} {Last}",
            "\n{First}",
            "{LAST}",
        ),
    ),
    (
        (
            "{Title}. {Last}",
            "{Title} {Last}",
            "{Title}. {First}-{Last}",
            "{Greeting} {Title}. {Last},",
            "{Greeting} {Last},",
            "{name} {copula} {Last}.",
            "{last}@example.org",
        ),
        (
            "{Last}",
            "{word}. {Last}",
            "({Last})",
            "{word}. {Word} {Last}",
            "{Last}.",
            "{Typo}",
        ),
    ),
    (
        (
            "{Given} {Last}",
            "{Given} {Last},",
            "{word}. {Given} {Last}",
            "\n{Given} {Last}",
            "{word}. {Ordinary} {Given} {Last}",
            "{word}. {Given} {Last} {speech}",
            "{meeting} {Given} {Last}.",
            "{Title}. {Given} {Last}",
            "{Closing},\n{Given} {Last}\n",
            "{Given} {First}-{Last}",
            "{GIVEN} {LAST}",
            "{given} {last} {speech}",
            "{meeting} {given} {last}",
            "{given}.{last}@example.org",
        ),
        (
            "{Given}",
            "{Last}",
            "{word}. {Last}",
            "{Last}'s",
            "{Typo}",
            "{word}. {Typo}",
            "{last}",
        ),
    ),
    (
        (
            "{First} {Last} {speech}",
            "\n{First} {Last} {speech}",
            "{meeting} {First} {Last}",
            "{meeting} {Last}",
            "{word}. {Last} {speech}",
            "{word}. {Ordinary} {Last} {speech}",
            "{Greeting} {Given},",
            "{Given}",
            "{word}. {Given}",
            "{meeting} {given}",
        ),
        ("{Given}", "{Last}", "{word}. {Last}", "\n{Last}", "{Typo}", "{Last}."),
    ),
    (
        (
            "{account}: {user}",
            "{Account}={user}",
            "{account} {copula} {user}",
            "@{user}",
            "@{nick}",
        ),
        ("{user}", "{user},", "@{user}", "{user}."),
    ),
    (("{account}: {nick}", "{Account}: {nick}\n"), ("@{nick}",)),
    (
        (
            "{credential}={key}",
            '{credential} = "{key}"',
            "{Credential}: {key}",
            "{credential} {copula} {key}",
        ),
        ("{key}", '"{key}"', "{key}."),
    ),
    (
        ("{long_key}", "{long_key}.", "\n{long_key}", "{credential}={phrase}"),
        ("{long_key}",),
    ),
)
# A surname can also be repeated in contexts that are not enough to identify it as a name.
_GENERIC_TEMPLATES = (
    "{article} {Typo}",
    "{word}. {Article} {Last}",
    "{place} {Last}",
    "{word}. {Typo} {Rare}",
)
_HARD_NEGATIVE_TEMPLATES = (
    "{Greeting} {word} {word}",
    "{greeting}. {Word}",
    "{closing} {word}",
    "{closing}. {Word}",
    "{name} {word}",
    "{name}. {Word}",
    "{name}\n{Word}",
    "{name} {copula} {word}",
    "{title} {word}",
    "{account} {word}",
    "{account} {copula} {word}",
    "{credential} {word}",
    "{credential}. {Word}",
    "{credential} {copula} {word}",
    "{mailbox}@example.org {word} {Mailbox}",
    "{word}_{word}_{word}_{number}",
    "{checksum}",
    "{WORD}",
    "{WORD} {WORD}.",
    "\n{WORD}! {WORD}\n",
    "{Word} {Word}",
    "{Greeting} {Addressee}",
    "\n{Greeting} {Addressee},",
    "{Greeting} {Ordinary}",
    "{ordinary}@example.org",
    "{word}. {Ordinary} {speech}",
    "{meeting} {ordinary}",
    "{meeting} {rare}",
    "{rare} {speech}",
    "{article} {Rare} {speech}",
    "{article} {Rare} {Rare}",
    "{word}. {Rare} {Rare}",
    "{Rare} {Rare}",
    "{Rare}",
    # Repetition alone must not cause a word to be labelled as a name.
    "{Refrain} " * 12,
    "\n{Refrain} {word}." * 12,
    "{Town} " * 8,
    "{TOWN}! {word} " * 8,
    "\n{Town} {word} {Town} {word}." * 4,
    "{place} {Town}",
    "{place} {Town}. {Town}",
    "{place} {Rare} {Town},",
    "{Rare} {Venue}",
    "{Patron} {Venue}",
)
_PLACEHOLDER_LABELS = {
    **dict.fromkeys(("given", "first", "last", "typo"), "name"),
    **dict.fromkeys(("user", "nick"), "handle"),
    **dict.fromkeys(("key", "long_key", "phrase"), "secret"),
}
_POSSIBLE_PII_PATTERN = re.compile(r"[@=]|\b(?=\w*\d)\w{16}")
_WORD_LISTS = {**CUES, "ordinary": ORDINARY_WORDS, "patron": CUES["given"]}
_WORDS_PER_EXAMPLE = 50
_DEFAULT_BACKGROUND_TEXT = (
    "The report is ready. It covers the first year, and the next one starts in May. "
    * 4
)


def generate_synthetic_examples(
    texts: Sequence[str], count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate ``count`` examples with labelled spans, cycling through ``texts``.

    Words that may be real addresses or secrets are dropped, as they would be labelled as non-PII.
    A default background text is always added, so a model can be fitted even on an empty corpus.
    """
    rng = Random(seed)
    texts = [_DEFAULT_BACKGROUND_TEXT, *texts]
    return [_inject_mentions(texts[i % len(texts)], rng) for i in range(count)]


def _inject_mentions(background: str, rng: Random) -> tuple[str, list[Span]]:
    tokens = list(
        filterfalse(_POSSIBLE_PII_PATTERN.search, re.split("[ {}]", background))
    )
    start = rng.randint(0, max(len(tokens) - _WORDS_PER_EXAMPLE, 0))
    tokens = tokens[start : start + _WORDS_PER_EXAMPLE]
    words = re.findall(r"[^\W\d_]+", " ".join(tokens).lower()) or ["the"]
    templates = rng.choices(_HARD_NEGATIVE_TEMPLATES, k=4)
    for first_mentions, repeats in rng.sample(
        _MENTION_TEMPLATES, rng.choice((0, 1, 2, 3))
    ):
        templates += [rng.choice(first_mentions)]
        placeholders = set(re.findall(r"{(\w+)}", templates[-1].lower()))
        placeholders |= {"typo"} if "last" in placeholders else set()
        repeats = (*repeats, rng.choice(_GENERIC_TEMPLATES))
        repeats = [
            t for t in repeats if placeholders & set(re.findall(r"{(\w+)}", t.lower()))
        ]
        templates += (
            rng.choices(repeats, k=rng.choice((0, 0, 1, 2, 6))) if repeats else []
        )
    for template in templates:
        tokens.insert(rng.randint(0, len(tokens)), template)

    values = _generate_fake_values(rng)
    text = ""
    spans = []
    for i, part in enumerate(re.split(r"{(\w+)}", " ".join(tokens))):
        placeholder = part.lower()
        if i % 2:
            choices = (
                _WORD_LISTS[placeholder].split()
                if placeholder in _WORD_LISTS
                else words
            )
            values["rare"] = "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 12)))
            value = values.get(placeholder) or rng.choice(choices)
            part = (
                value.upper()
                if part.isupper()
                else value.title() if part.istitle() else value
            )
            if placeholder in _PLACEHOLDER_LABELS:
                spans.append(
                    Span(
                        _PLACEHOLDER_LABELS[placeholder],
                        len(text),
                        len(text) + len(part),
                    )
                )
        text += part
    return text, spans


def _generate_fake_values(rng: Random) -> dict[str, str]:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    hex_digits = digits + "abcdef"
    surname = random_string(ascii_lowercase, 2, 12)
    typo_idx = rng.randrange(1, len(surname))
    typos = [
        f"{surname}s",
        surname[:typo_idx]
        + random_string(ascii_lowercase, 0, 1)
        + surname[typo_idx + 1 :],
    ]
    return {
        "given": rng.choice(CUES["given"].split()),
        "refrain": rng.choice([*ORDINARY_WORDS.split(), *CUES["article"].split()]),
        "first": random_string(ascii_lowercase, 2, 12),
        "last": surname,
        "typo": rng.choice(typos) if len(surname) > 5 else surname,
        **{
            name: random_string(ascii_lowercase, 3, 12)
            for name in ("nick", "phrase", "town")
        },
        "user": random_string(ascii_lowercase, 3, 8)
        + rng.choice([random_string(digits, 1, 4), "_" + random_string("abc", 2, 5)]),
        "key": random_string(rng.choice([hex_digits, ascii_letters + digits]), 6, 40)
        + random_string(digits, 1, 1),
        "long_key": random_string(
            rng.choice([ascii_uppercase, ascii_letters]) + digits * 2, 20, 40
        ),
        "number": random_string(digits, 1, 6),
        "checksum": random_string(hex_digits, 7, 40),
    }
