"""The corpus pipeline: each stage's decisions reach the end."""

from __future__ import annotations

import os
from collections import Counter

import pytest
import samples

from diskfleet.llm import mixing

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files")
    rows = samples.documents(300)
    # A made-up address.
    rows.append((9000, rows[14][1] + " write to someone@mail.example.org " + rows[15][1] * 3, "en", "hot", 0))
    samples.frame(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    docs, kept = samples.frame(spark, rows), []
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == samples.frame(spark, rows).columns
        kept.append(docs.collect())
    good, single, clean, mixed = kept
    assert 0 < len(single) < len(good) < len(rows)
    assert not any("@" in r.text for r in clean) and {r.doc_id for r in clean} == {r.doc_id for r in single}
    assert {r.doc_id for r in mixed} <= {r.doc_id for r in clean}
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in packed if r.piece == 0) == sorted(r.doc_id for r in mixed)


def test_missing_and_repeated_ids(spark, tmp_path):
    """A table loaded twice, with some ids missing, gives what one copy gives."""
    rows = [r for r in samples.documents(150) if r[1] and len(r[1]) > 200]
    once = [(None if i % 5 == 0 else r[0], *r[1:]) for i, r in enumerate(rows)]
    single = corpus_pipeline.keep_one_of_each_group(spark, samples.frame(spark, once * 2), str(tmp_path)).collect()
    expected = corpus_pipeline.keep_one_of_each_group(spark, samples.frame(spark, once), str(tmp_path)).collect()
    assert sorted(map(str, single)) == sorted(map(str, expected))
    assert {r.text for r in single} == {r[1] for r in rows} and None in {r.doc_id for r in single}


def test_mix_counts_every_row(spark, tmp_path):
    rows = [r for r in samples.documents(150)[len(samples.ODD_TEXTS):] if len(r[1]) > 200]
    rows = [(None if i % 5 == 0 else r[0], *r[1:]) for i, r in enumerate(rows)] * 3
    mixed = corpus_pipeline.repeat_to_mix(spark, samples.frame(spark, rows), str(tmp_path)).collect()
    expected: Counter = Counter()
    for r in mixing.mix_sources(samples.frame(spark, rows), carried=("text",)).collect():
        expected[r.doc_id, r.text] += r.copies
    assert Counter((r.doc_id, r.text) for r in mixed) == +expected
    assert None in {r.doc_id for r in mixed}
    words = sum(len(r[1].split()) for r in rows)
    assert abs(sum(len(r.text.split()) for r in mixed) - mixing.TOTAL_SHARE * words) < 0.01 * words


def test_columns_named_like_working_columns_stay(spark, tmp_path):
    df = samples.frame(spark, samples.documents(60)).selectExpr("*", "doc_id * 7 as _row", "'x' as _copy")
    for name, stage in corpus_pipeline.STAGES[1:4:2]:
        found = stage(spark, df, str(tmp_path))
        assert found.columns == df.columns, name
        assert found.count() and found.where("_row != doc_id * 7 or _copy != 'x'").isEmpty(), name


def test_texts_are_stored_once_per_stage(spark, tmp_path, monkeypatch):
    """Stages that read a stored stage use its row numbers."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files")
    samples.frame(spark, samples.documents(60)).write.parquet(str(tmp_path / "documents.parquet"))
    names, store = [], corpus_pipeline.stored
    monkeypatch.setattr(corpus_pipeline, "stored", lambda df, name, *rest: names.append(name) or store(df, name, *rest))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.count() and corpus_pipeline.NUMBER not in packed.columns
    assert "places" in names and "numbered" not in names
