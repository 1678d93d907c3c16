"""Language identification, packing, mixing and repeated passages."""

from __future__ import annotations

import os
import random
import re
import subprocess
import sys
import zlib
from array import array
from collections import defaultdict

import pytest
import samples
from pyspark.sql import functions as F

from diskfleet.llm import language_id, mixing, packing, passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_languages_held_out(spark):
    rows = samples.documents(400)
    learn, test = rows[:250], rows[250:]
    found = language_id.identify_languages(samples.frame(spark, test + rows[:12]), samples.frame(spark, learn)).collect()
    long = [r for r in found if r.lang and len(r.text) > 30]
    assert sum(r.lang == r.lang_pred for r in long) >= 0.99 * len(long)
    for r in found:
        assert 0 <= r.score <= 1 and (r.lang_pred == "und") == (not any(map(str.isalpha, r.text or "")))
    nothing = samples.frame(spark, [])
    assert language_id.identify_languages(nothing, samples.frame(spark, learn)).count() == 0
    assert {r.lang_pred for r in language_id.identify_languages(samples.frame(spark), nothing).collect()} == {"und"}


def test_plan_fills_sequences():
    rng = random.Random(2)
    lengths = [rng.choice([1, 7, rng.randint(1, 100), rng.randint(1, 60)]) for _ in range(3000)]
    counts = {n: lengths.count(n) for n in set(lengths)}
    plan = packing.plan_sequences(counts, 100)
    used = defaultdict(int)
    for times, pattern in plan:
        assert sum(pattern) <= 100
        for n in pattern:
            used[n] += times
    assert used == counts
    assert sum(t for t, _ in plan) <= 1.02 * sum(lengths) / 100 + 1


@pytest.fixture()
def tokenizer() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packing_round_trip(spark, tokenizer, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "BUCKET_ROWS", 40)
    rows = samples.documents(120)
    # Made-up texts that hold the tokenizer's own tokens, or nearly.
    marked = ["one <|endoftext|> two", "River<|endoftext|>Stone. <|startoftext|>", "<|ENDOFTEXT|> <|EndOfText|>1 end<| |>", "(<|endoftext|>)."]
    rows += [(9000 + i, text, None, None, 0) for i, text in enumerate(marked)]
    placed = packing.pack_documents(samples.frame(spark, rows), tokenizer, capacity=256).collect()
    whole = Tokenizer.from_file(tokenizer)
    pieces, sequences = {(r.doc_id, r.piece): r for r in placed}, defaultdict(list)
    assert len(pieces) == len(placed)
    for doc, text, *_ in rows:
        ids = whole.encode(text or "", add_special_tokens=False).ids + [packing.END]
        for piece, at in enumerate(range(0, len(ids), 256)):
            row, part = pieces.pop((doc, piece)), ids[at : at + 256]
            assert (row.start, row.length, row.ids_crc32) == (at, len(part), zlib.crc32(array("I", part).tobytes()))
            sequences[row.sequence_id].append((row.offset, row.length))
    assert not pieces
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert packing.pack_documents(samples.frame(spark, []), tokenizer).count() == 0


def test_packing_workers_load_no_pandas():
    # Workers import the module; pandas would cost each of them some 50 MB.
    code = "import sys, diskfleet.llm.packing; sys.exit('pandas' in sys.modules)"
    assert subprocess.run([sys.executable, "-c", code], cwd=os.path.dirname(samples.__file__) + "/../..").returncode == 0


def test_mix_meets_targets(spark):
    rows = samples.documents(900)
    mixed = mixing.mix_sources(samples.frame(spark, rows)).collect()
    again = mixing.mix_sources(samples.frame(spark, rows[::-1]).repartition(3)).collect()
    assert sorted(mixed) == sorted(again)
    text = {r[0]: r[1] for r in rows}
    by_source = defaultdict(list)
    for r in mixed:
        assert r.size == len(WORD.findall(text[r.doc_id] or "")) and 0 <= r.copies <= 2
        by_source[r.source].append(r)
    sizes = {s: sum(r.size for r in found) for s, found in by_source.items()}
    # Targets by hand: reshare what exceeds twice a source until none does.
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(order)}
    full: set = set()
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        level = left / sum(weight[s] for s in order if s not in full)
        over = {s for s in order if s not in full and level * weight[s] > 2 * sizes[s]}
        if not over:
            break
        full |= over
    for s, found in by_source.items():
        want = 2 * sizes[s] if s in full else level * weight[s]
        assert found[0].target == pytest.approx(want)
        assert sum(r.copies * r.size for r in found) == pytest.approx(want, abs=5)
    assert mixing.mix_sources(samples.frame(spark, [])).count() == 0


def test_repeated_passages(spark):
    rng = random.Random(4)
    shared = [samples.sentence(rng, "en", n).split() for n in (49, 50, 51, 120)]
    rows = [(i, t, None, None, 0) for i, t in enumerate(samples.ODD_TEXTS)]
    for i in range(60):
        words = samples.sentence(rng, "fr", rng.choice([0, 10, 70])).split()
        for part in rng.sample(shared, rng.choice([0, 1, 2])):
            words[rng.randint(0, len(words)) : 0] = part[: rng.choice([50, 200])]
        rows.append((1000 - i, "\n".join(words), None, None, 0))
    rows += [(2000 + i, rows[20][1], None, None, 0) for i in range(3)] + [(3000, "word " * 200, None, None, 0)]
    words = {r[0]: WORD.findall(r[1] or "") for r in rows}
    first: dict = {}
    for doc in sorted(words):
        for i in range(len(words[doc]) - 49):
            first.setdefault(tuple(words[doc][i : i + 50]), doc)
    for r in passages.remove_repeated(samples.frame(spark, rows).repartition(5)).collect():
        mine = words[r.doc_id]
        gone = {i + k for i in range(len(mine) - 49) if first[tuple(mine[i : i + 50])] < r.doc_id for k in range(50)}
        assert (r.n_words, r.n_removed) == (len(mine), len(gone)), r.doc_id
        assert r.kept == " ".join(w for i, w in enumerate(mine) if i not in gone)
    assert passages.remove_repeated(samples.frame(spark, [])).count() == 0


def test_sample_counts_copies_once(spark):
    rows = [("en", "one text")] * 3000 + [("en", f"text number {i}") for i in range(300)]
    found = language_id.labelled_sample(spark.createDataFrame(rows, "lang string, text string"), "text", "lang", 100).collect()
    assert len({r["_body"] for r in found}) == len(found) == 100
