"""Small document tables for the corpus operators. All texts, people and
numbers in them are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

VOCABULARY = {
    "en": "the of and to in is was that river stone with from light under morning teacher garden walking".split(),
    "fr": "le la les des une est dans pour rivière pierre avec lumière sous matin élève jardin très être".split(),
    "de": "der die das und ist nicht fluss stein mit licht unter morgen lehrer garten für über schön groß".split(),
}
ODD_TEXTS = (
    None,
    "",
    " \n\t ",
    "a",
    "the the",
    "12345",
    "é  ß\x0bx\x0cy\rz",
    "MIT License\nCC-BY, gnu general public licence. Apache  license! apache-LICENSE",
    "same line\nsame line\n \nsame line\n\n",
    "word " * 3000,
    "x" * 50_000,
    "\x00\x01 \U0001f600 # $ % & | < > *",
)


def sentence(rng: random.Random, lang: str, n: int) -> str:
    return " ".join(rng.choice(VOCABULARY[lang]) + rng.choice(["", "", "", ",", "."]) for _ in range(n))


def documents(n: int = 200, seed: int = 1) -> list[tuple]:
    """Odd texts first, then prose with a hot source, copies and null columns."""
    rng = random.Random(seed)
    texts = [(t, None, None) for t in ODD_TEXTS]
    for i in range(n):
        lang = rng.choice(list(VOCABULARY))
        text = sentence(rng, lang, rng.choice([3, 30, 80, 200]))
        texts.append((text, lang, "hot" if i % 3 == 0 else f"s{i % 7}"))
    texts += texts[20:30]
    return [(i * 3, t, lang, src, len(t or "")) for i, (t, lang, src) in enumerate(texts)]


def frame(spark, rows: list[tuple] | None = None):
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA)
