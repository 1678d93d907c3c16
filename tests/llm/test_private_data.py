"""Personal data: patterns against Python's regular expressions, and terms
that disclose an entity. All people, addresses and numbers are made up."""

from __future__ import annotations

import re

import samples
from pyspark.sql import functions as F

from diskfleet.llm import private_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": lambda: True,
        "ip": lambda: all(int(p) <= 255 for p in value.split(".")),
        "card": lambda: 14 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda: 10 <= len(digits) <= 15,
    }[kind]()


def by_hand(text: str | None) -> str:
    spans = [
        (m.start(), rank, f"{kind}:{m.start()}:{m.end()}")
        for rank, (kind, p) in enumerate(PATTERNS.items())
        for m in re.finditer(p, text or "")
        if valid(kind, m.group())
    ]
    return ",".join(s for *_, s in sorted(spans))


TEXTS = [
    "write to a.b@c.de_f@g.h or x@y, éx@mail.example.com\U0001f600 1@2.3",
    "a@b.c@d.e a@b..c a@-.-",
    "10.0.0.1 300.1.1.1 1.2.3.4.5.6.7.8 001.002.003.0004 1.2.3",
    "4539 1488 0343 6467 then 4539-1488-0343-6467-1 4539148803436467",
    "+1 (386) 555-3733 4539148803436467 and +49.30.1234567 +1 2",
    "+4539148803436467 5" + " 1" * 30 + " +12 34 (56) 78-90 11",
    "1" * 40_000,
    "a" * 40_000 + "@",
    "@.+" * 50,
]


def test_patterns(spark):
    rows = samples.documents(40) + [(1000 + i, t, None, None, 0) for i, t in enumerate(TEXTS * 2)]
    found = private_data.find_private_data(samples.frame(spark, rows).withColumn("Base", F.lit(1)))
    got = {r.doc_id: r.spans for r in found.select("doc_id", private_data.listed(F.col("base")).alias("spans")).collect()}
    assert got == {r[0]: by_hand(r[1]) for r in rows}
    assert private_data.find_private_data(samples.frame(spark, [])).count() == 0


def test_terms_that_disclose(spark):
    """A made-up name stands beside the same address in several texts and,
    elsewhere, alone; common words beside the address stay."""
    prose = [r[1] for r in samples.documents(60, seed=3)[12:]]
    rows = [(i, f"{p} stone contact Quendrick at q7@mail.example.org with {p}", None, None, 0) for i, p in enumerate(prose[:5])]
    rows += [(100 + i, f"stone contact at with {p}", None, None, 0) for i, p in enumerate(prose)]
    rows.append((500, "yesterday QUENDRICK left", None, None, 0))
    got = {r.doc_id: [s.value for s in r.terms] for r in private_data.find_private_data(samples.frame(spark, rows)).collect()}
    assert got[0] == ["Quendrick"] and got[500] == ["QUENDRICK"]
    assert all(not got[i] for i in got if 100 <= i < 500)
    clean = {r.doc_id: r.text for r in private_data.remove_private_data(samples.frame(spark, rows)).collect()}
    assert "stone contact <TERM> at <EMAIL> with" in clean[0] and clean[500] == "yesterday <TERM> left"
    assert clean[100] == rows[5][1]


def test_removal_leaves_nothing(spark):
    rows = [(i, t, "en", "s", 0) for i, t in enumerate([None, *TEXTS[:6]])]
    clean = private_data.remove_private_data(samples.frame(spark, rows))
    assert clean.columns == samples.frame(spark, rows).columns
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert texts.pop(0) is None and all(by_hand(t) == "" for t in texts.values())


def test_overlapping_kinds_go_whole(spark):
    texts = {
        "call +33.1.42.68.53.00 now": "call <PHONE> now",
        "\U0001f600" * 3000 + " +33.1.42.68.53.00, a@b.c": "\U0001f600" * 3000 + " <PHONE>, <EMAIL>",
        # A card number only once the address beside it is gone.
        "4539148803436467 10.0.0.1": "<CARD> <IP>",
        "nothing here": "nothing here",
    }
    rows = [(i, t, "en", "s", 0) for i, t in enumerate(texts)]
    clean = private_data.remove_private_data(samples.frame(spark, rows)).orderBy("doc_id").collect()
    assert [r.text for r in clean] == list(texts.values())


def test_rows_that_share_an_id_keep_their_own_terms(spark):
    """A made-up name stands beside one address; two texts with it share an id."""
    prose = [r[1] for r in samples.documents(60, seed=3)[12:]]
    rows = [(i, f"{p} stone contact Quendrick at q7@mail.example.org with {p}", None, None, 0) for i, p in enumerate(prose[:5])]
    rows += [(100 + i, f"stone contact at with {p}", None, None, 0) for i, p in enumerate(prose)]
    texts = ["QUENDRICK left", "yesterday evening Quendrick came"]
    rows += [(500, f" {text} ", None, None, 0) for text in texts]
    found = private_data.find_private_data(samples.frame(spark, rows)).where("doc_id = 500").collect()
    assert sorted((s.first, s.value) for r in found for s in r.terms) == [(1, "QUENDRICK"), (19, "Quendrick")]
