"""The queries on a folder of tables, against direct computations."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import pytest
import samples

from diskfleet.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts() -> dict[int, tuple]:
    """Documents by id: odd ones, copies, a shared passage and near copies."""
    rows = samples.documents(120, seed=9)
    passage = next(t for _, t, *_ in rows[12:] if len(WORD.findall(t)) == 80)
    many = next(t for _, t, *_ in rows[12:] if len(WORD.findall(t)) == 200)
    # The address and the number are made up for the test.
    added = [f"é start {passage} end one", f"other {passage} tail", many + " more", "é mail a.b@example.org or +1 555 010 9999 now"]
    rows += [(5000 + i, text, "en", "s1", len(text)) for i, text in enumerate(added)]
    return {row[0]: row for row in rows}


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("tables")
    samples.frame(spark, list(texts.values())).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_unrepeated_texts(spark, tables, texts):
    first, starts = {}, {}
    for key in sorted(texts):
        words = WORD.findall(texts[key][1] or "")
        starts[key] = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        for window in starts[key]:
            first.setdefault(window, key)
    removed = 0
    found = queries.unrepeated_texts(spark, tables).collect()
    assert len(found) == len(texts)
    for row in found:
        words = WORD.findall(texts[row.doc_id][1] or "")
        gone = {i + k for i, w in enumerate(starts[row.doc_id]) if first[w] < row.doc_id for k in range(50)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert row.kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        removed += len(gone)
    assert removed > 100


def test_duplicate_groups(spark, tables, texts):
    sets = {}
    for key, row in texts.items():
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in row[1] or ""))
        sets[key] = set(zip(words, words[1:])) if len(words) > 1 else set(words)
    root = {key: key for key in texts}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {key: low if at == high else at for key, at in root.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in queries.duplicate_groups(spark, tables).collect()}
    assert found == {key: (len(sets[key]), root[key], root[key] == key) for key in texts}
    assert root != {key: key for key in texts}


def test_languages_hold_out_by_checksum(spark, tables, texts):
    found = queries.languages(spark, tables).collect()
    assert {r.doc_id for r in found} == set(texts)
    for row in found:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.lang_pred in {"en", "fr", "de", "und"}
        if not any(c.isalpha() for c in texts[row.doc_id][1] or ""):
            assert row.lang_pred == "und"


def test_source_mix_meets_targets(spark, tables, texts):
    words, taken, target = defaultdict(int), defaultdict(int), {}
    for row in queries.source_mix(spark, tables).collect():
        source = texts[row.doc_id][3]
        assert row.size == len(WORD.findall(texts[row.doc_id][1] or ""))
        assert 0 <= row.taken <= 2 * row.size
        words[source] += row.size
        taken[source] += row.taken
        target[source] = row.target
        assert row.source_size == sum(len(WORD.findall(t[1] or "")) for t in texts.values() if t[3] == source)
    assert sum(target.values()) == pytest.approx(1.5 * sum(words.values()))
    for source, want in target.items():
        # One text holds nearly all words of the documents without a source, and is taken whole or not.
        near = 30 if source else 1500
        assert want <= 2 * words[source] and taken[source] == pytest.approx(want, abs=near)


def test_private_spans_digest(spark, tables, texts):
    found = {r.doc_id: r for r in queries.private_spans(spark, tables).collect()}
    assert set(found) == set(texts)
    text = texts[5003][1]
    mail, phone = text.index("a.b@"), text.index("+1")
    want = f"email:{mail}:{text.index(' or')},phone:{phone}:{text.index(' now')}"
    row = found[5003]
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 0, 0, 1)
    assert row.base_sha256 == hashlib.sha256(want.encode()).hexdigest()
    assert set(want.split(",")) <= set(row.spans.split(","))
    assert found[0].spans == "" and found[0].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_quality_verdicts_return_no_text(spark, tables, texts):
    found = queries.quality_verdicts(spark, tables)
    assert not {"text", "lang", "source"} & set(found.columns)
    assert {r.doc_id for r in found.collect()} == set(texts)
