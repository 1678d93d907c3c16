"""Near duplicates against all pairs, and components of a graph."""

from __future__ import annotations

import random
import re

import pytest
import samples

from diskfleet.llm import graph, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def roots(nodes, links) -> dict:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(40)] + [(rng.randint(100, 300), rng.randint(100, 300)) for _ in range(110)] + [(7, 7)]
    got = {r.node: r.root for r in graph.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = roots({n for e in edges if e[0] != e[1] for n in e}, edges)
    assert got == want


def shingles(text: str | None, k: int) -> set:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


@pytest.mark.parametrize("k", [2, 5])
def test_near_duplicates(spark, k):
    rng = random.Random(k)
    texts = list(samples.ODD_TEXTS)
    for _ in range(12):
        words = samples.sentence(rng, "de", rng.choice([40, 120])).split()
        for _ in range(12):  # a chain of edits, so that distant copies are linked through others
            for _ in range(rng.choice([0, 1, 2, 3])):
                words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
            texts.append(" ".join(words) if rng.random() < 0.8 else " ".join(words).upper())
    rows = [(i, t, None, None, 0) for i, t in enumerate(texts)]
    sets = {i: shingles(t.translate({223: "ß"}) if t else t, k) for i, t, *_ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b])]
    want = roots(sets, links)
    found = near_duplicates.near_duplicate_groups(samples.frame(spark, rows), shingle=k).collect()
    assert {r.doc_id: r.component_id for r in found} == want
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}
    assert near_duplicates.near_duplicate_groups(samples.frame(spark, [])).count() == 0
