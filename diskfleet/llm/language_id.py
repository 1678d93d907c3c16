"""Language identification with a string kernel.

Two texts are as alike as the character n-grams (1 to 3 long) both contain:
the blended-spectrum presence kernel, normalised by both sizes. One-versus-rest
kernel ridge regression is fitted on a bounded, labelled sample in the space of
a few landmark texts (Nystroem). The kernel is linear in the presence bits, so
landmarks and weights fold into one matrix and a batch of whole texts is
scored by a single matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Hashed n-grams, and the n-grams' lengths.
FEATURES = 1 << 15
LENGTHS = (1, 2, 3)
#: Most labelled texts the model is fitted on, over all languages; the sample
#: is chosen by a hash of the text, evenly per language.
MAX_SAMPLE = 2000
LANDMARKS = 400
RIDGE = 0.1
#: Texts scored by one matrix product.
BATCH = 64
UNKNOWN = "und"


def presence(texts: list[str]) -> np.ndarray:
    """Boolean matrix: does text i contain (hashed) n-gram j? Texts are read
    whole; ASCII characters other than letters count as spaces."""
    out = np.zeros((len(texts), FEATURES), dtype=bool)
    for row, text in zip(out, texts):
        code = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32).copy()
        code[code < 97] = 32
        gram = np.zeros(len(code), dtype=np.uint32)
        for n in LENGTHS:
            if len(code) < n:
                break
            gram = gram[: len(code) - n + 1] * np.uint32(0x01000193) + code[n - 1 :] + np.uint32(n)
            row[(gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - 15)] = True
    return out


def _unit(bits: np.ndarray) -> np.ndarray:
    bits = bits.astype(np.float32)
    return bits / np.sqrt(np.maximum(bits.sum(axis=1, keepdims=True), 1))


def fit(bits: np.ndarray, labels: list[str]) -> tuple[list[str], np.ndarray]:
    """Languages and one column of n-gram weights for each."""
    languages = sorted(set(labels))
    landmarks = _unit(bits[:: -(-len(bits) // LANDMARKS)])
    values, vectors = np.linalg.eigh(landmarks @ landmarks.T)
    solid = values > 1e-6 * values.max()
    root = vectors[:, solid] / np.sqrt(values[solid])
    mapped = np.concatenate([_unit(bits[i : i + 256]) @ landmarks.T for i in range(0, len(bits), 256)]) @ root
    wanted = np.array([[label == x for x in languages] for label in labels], dtype=np.float32)
    # Languages weigh alike, whatever their share of the sample.
    weight = (1 / wanted.sum(axis=0))[wanted.argmax(axis=1)][:, None] * len(labels) / len(languages)
    gram = mapped.T @ (weight * mapped) + RIDGE * np.eye(mapped.shape[1], dtype=np.float32)
    return languages, (landmarks.T @ (root @ np.linalg.solve(gram, mapped.T @ (weight * wanted)))).astype(np.float32)


def labelled_sample(labelled: DataFrame, text: str, language: str, most: int) -> DataFrame:
    """At most ``most`` different labelled texts, evenly per language."""
    usable = labelled.where(F.col(language).isNotNull() & F.col(text).rlike(r"\p{L}"))
    usable = usable.select(F.col(language).alias("_lang"), F.col(text).alias("_body"))
    # Copies count once.
    counts = usable.select("_lang", F.xxhash64("_body")).distinct().groupBy("_lang").count()
    each = max(1, most // max(1, counts.count()))
    # A hash threshold thins out each language before its texts are ordered.
    share = F.pmod(F.xxhash64("_body"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    thinned = usable.join(F.broadcast(counts), "_lang").withColumn("_share", share)
    thinned = thinned.where(F.col("_share") * F.col("count") < 2 * each + 20).dropDuplicates(["_lang", "_share"])
    order = Window.partitionBy("_lang").orderBy("_share")
    return thinned.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= each).select("_lang", "_body", "_n")


def identify_languages(
    documents: DataFrame,
    labelled: DataFrame,
    text: str = "text",
    language: str = "lang",
    max_sample: int = MAX_SAMPLE,
) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1) to every document.

    ``labelled`` holds texts and their languages to learn from; only the text
    of ``documents`` is looked at. Null texts and texts without a letter get
    ``und``, as does everything if there is nothing to learn from. Existing
    columns of those names are replaced.
    """

    def packed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i in range(0, len(frame), BATCH):
                part = frame.iloc[i : i + BATCH]
                bits = np.packbits(presence(list(part["_body"])), axis=1)
                yield pd.DataFrame({"_lang": part["_lang"], "_n": part["_n"], "bits": [b.tobytes() for b in bits]})

    # Bounded by max_sample rows of 4 kB.
    sample = labelled_sample(labelled, text, language, max_sample).mapInPandas(packed, "_lang string, _n int, bits binary")
    rows = sorted(sample.collect(), key=lambda r: (r["_n"], r["_lang"]))
    languages, weights = [UNKNOWN], np.zeros((FEATURES, 1), dtype=np.float32)
    if rows:
        bits = np.unpackbits(np.array([np.frombuffer(r["bits"], dtype=np.uint8) for r in rows]), axis=1).astype(bool)
        languages, weights = fit(bits, [r["_lang"] for r in rows])

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        names, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if t is not None and any(map(str.isalpha, t))]
        for i in range(0, len(known), BATCH):
            at = known[i : i + BATCH]
            result = _unit(presence([texts.iat[k] for k in at])) @ weights
            names[at] = np.array(languages, dtype=object)[result.argmax(axis=1)]
            scores[at] = np.clip(result.max(axis=1), 0, 1)
        return pd.DataFrame({"lang_pred": names, "score": scores})

    kept = [f"`{c}`" for c in documents.columns if c.lower() not in ("lang_pred", "score")]
    out = documents.select(*kept, predicted(text).alias("_predicted"))
    return out.select(*kept, "_predicted.lang_pred", "_predicted.score")
