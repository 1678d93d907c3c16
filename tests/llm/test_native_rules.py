"""URL rules, quality rules and the license scan against brute force."""

from __future__ import annotations

import re
from collections import Counter

import pytest
import samples
from pyspark.sql import functions as F

from diskfleet.llm import licenses, quality_rules, url_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")

URLS = [
    None,
    "",
    "no scheme.com/en/",
    "http://A.Example.COM/en/1?q=/en/",
    "http://www.example.com/en/x",
    "http://example.com/fr/x#top",
    "http://notexample.net/es",
    "http://m.b.net/es/",
    "http://x.org/a.com/b",
    "http://my-casino.org/",
    "http://org.example/casino",
    "http://com",
    "://com/x",
    "http://a.com/" + "y" * 5000,
    "ftp://é.net/fr/ü\nz",
]


def rule_by_hand(url: str | None) -> tuple[str, str, str | None]:
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split(r"[/?#]", rest)[0]
        path = re.split(r"[?#]", rest[len(host):])[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    best = None
    for _, rule in url_rules.SITE_RULES:
        at = rule.index("/")
        if (host == rule[:at] or host.endswith("." + rule[:at])) and path.startswith(rule[at:]):
            best = rule if best is None or len(rule) > len(best) else best
    return host, path, best


def test_url_rules(spark):
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(URLS * 2)], "page_id long, url string, Rule string")
    verdict_of = {rule: verdict for verdict, rule in url_rules.SITE_RULES}
    for row in url_rules.judge_urls(pages).collect():
        host, path, rule = rule_by_hand(row.url)
        assert (row.host, row.path, row.rule) == (host, path, rule), row
        assert row.verdict == (verdict_of[rule] if rule else "block" if "casino" in host else "allow")
    assert url_rules.judge_urls(pages.limit(0)).count() == 0


def test_globs_across_words():
    """Patterns longer than one 64-bit word, and both wildcards."""
    long = "a" * 70 + "*b" + "c" * 70
    found = url_rules.GlobSet([long, "x*z", "x**z", "**q**"]).matches(
        [b"a" * 70 + b"--b" + b"c" * 70, b"xyyz", b"xy/z", b"", b"aaqbb", b"xz"]
    )
    assert found.tolist() == [
        [True, False, False, False],
        [False, True, True, False],
        [False, False, True, False],
        [False] * 4,
        [False, False, False, True],
        [False, True, True, False],
    ]


def counts_by_hand(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    return (
        len(words),
        sum(map(len, words)),
        sum(text.count(c) for c in "#*$%&|<>"),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_quality_counts_and_verdicts(spark):
    rows = samples.documents()
    rows[30] = (rows[30][0], "one two three four five six seven eight nine ten " * 4 + "end", "en", "hot", 0)
    judged = quality_rules.judge_quality(samples.frame(spark, rows).withColumn("Kept", F.lit(1))).collect()
    assert len(judged) == len(rows)
    for row in judged:
        want = counts_by_hand(row.text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (row.base_failed and row.kept)
    assert quality_rules.judge_quality(samples.frame(spark, [])).count() == 0


def test_quality_cutoffs_follow_the_group(spark):
    """Symbols are normal in one source and an outlier in the other."""
    prose = [s for _, s, *_ in samples.documents(900, seed=5) if s and 30 <= len(s.split()) <= 200]
    rows = [(i, t, "xx", "plain", 0) for i, t in enumerate(prose[:300])]
    rows += [(1000 + i, t.replace(" ", " # ") if i % 2 else t, "xx", "symbols", 0) for i, t in enumerate(prose[300:600])]
    rows.append((5000, prose[0].replace(" ", " # "), "xx", "plain", 0))
    kept = {r.doc_id: r.kept for r in quality_rules.judge_quality(samples.frame(spark, rows)).collect() if not r.base_failed}
    assert kept.pop(5000) is False
    assert sum(kept.values()) >= 0.97 * len(kept)


def test_quality_cutoffs_agree_between_runs_and_follow_exact_quartiles(spark):
    """A small group takes the cutoffs of its language, a large one its own."""
    counts = {"n_symbols": 0, "n_dup_lines": 0, "n_repeat_words": 0}
    rows = [("xx", "large", 1000, 100 + i % 200) for i in range(2000)] + [("xx", "small", 1000, 900)] + [(None, None, 1000, 0)]
    counted = spark.createDataFrame(rows, "lang string, source string, n_words long, n_shouts long")
    counted = counted.withColumns({name: F.lit(value).cast("long") for name, value in counts.items()})
    first, again = (
        {r._source: r._max_shout_ratio for r in quality_rules.group_cutoffs(counted.repartition(n)).collect()} for n in (3, 7)
    )
    slack = quality_rules.RATIOS["shout_ratio"]
    assert first == again
    want = 0.25 + quality_rules.FENCE * (0.25 - 0.15) + slack
    assert first["large"] == pytest.approx(want, rel=0.05)
    assert first["small"] == pytest.approx(want, rel=0.05)
    assert first[None] == pytest.approx(slack)


LICENSE_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_license_phrases(spark):
    for row in licenses.label_licenses(samples.frame(spark)).join(samples.frame(spark).select("doc_id", "text"), "doc_id").collect():
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in row.text or "")
        words, places, labels = LICENSE_WORD.findall(text), [], set()
        for label, phrase in licenses.PHRASES:
            phrase = phrase.split()
            at = [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
            places += at
            labels |= {label} if at else set()
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(places), ",".join(sorted(labels)))
        assert (row.first_word, row.last_word) == ((min(places), max(places)) if places else (None, None))
        assert labels <= set(row.labels.split(",")) | {""} and 0 <= row.score <= 1


def test_license_notices_with_edits(spark):
    label, notice = licenses.NOTICES[0]
    words = notice.split()
    edited = " ".join(words[:12] + ["really"] + words[12:20] + words[21:])
    rows = [(1, "intro words " + notice, None, None, 0), (2, edited, None, None, 0), (3, " ".join(words[:7]), None, None, 0)]
    got = {r.doc_id: (r.labels, r.n_base) for r in licenses.label_licenses(samples.frame(spark, rows)).collect()}
    assert got == {1: (label, 0), 2: (label, 0), 3: ("", 0)}
    assert licenses.label_licenses(samples.frame(spark, [])).count() == 0
