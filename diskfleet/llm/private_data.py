"""Personal data: patterns, and the terms that give it away.

Addresses and numbers are found by pattern. Words that stand near such an
entity again and again, and hardly anywhere else, disclose it even where the
pattern itself is gone. Corpus counts measure this: the pointwise mutual
information of term and entity, as a share of the entity's whole information
content. Terms above the threshold are removed as well. DataFrame functions
only; corpus counts are aggregated before each shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diskfleet.llm.common import stored
from diskfleet.operators.sizing import broadcast_if_small

# Possessive quantifiers and the look-behinds keep every pattern linear in
# the length of the text. \G stands for the end of the match before.
_LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A character every match holds; texts without it are not searched.
_SIGNS = {"email": "@", "ip": ".", "phone": "+"}
_IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

#: Characters on each side of an entity in which terms are looked for.
CONTEXT = 60
#: Different contexts in which a term must stand near the same entity.
MIN_CONTEXTS = 3
#: Share of an entity's information content that a term may disclose.
MAX_DISCLOSURE = 0.8
#: Most rows (terms, or documents to change) that are broadcast.
MAX_BROADCAST_ROWS = 200_000
#: Texts are cut into parts of two to this many characters.
PART_BITS = 10

_TERM = r"(?<=[^\p{L}\p{N}])\p{L}{3,}+(?=[^\p{L}\p{N}])"
_SPANS = "array<struct<first:int,rank:int,kind:string,last:int,value:string>>"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]+", "")
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return value.rlike(rf"^{_IP_PART}(?:\.{_IP_PART}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(10, 15)


def _valid_span(kind: str, span: Column) -> Column:
    return _valid(kind, span["value"])


def _matches(kind: str, text: Column) -> Column:
    found = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
    return F.when(F.contains(text, F.lit(_SIGNS[kind])), found) if kind in _SIGNS else found


def _placed(text: Column, found: Column | str, pattern: Column, kind: str, rank: int) -> Column:
    """Spans of the matches ``found``: places follow from the
    lengths of the pieces between them, which are what splitting leaves."""
    pieces = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    pairs = F.zip_with(pieces, found, lambda piece, value: F.struct(F.length(piece).alias("gap"), value.alias("value")))

    def place(done: Column, pair: Column) -> Column:
        first = done["at"] + pair["gap"]
        last = first + F.length(pair["value"])
        span = F.struct(
            first.alias("first"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), last.alias("last"), pair["value"].alias("value")
        )
        return F.struct(last.alias("at"), F.array_append(done["spans"], span).cast(_SPANS).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    placed = F.aggregate(pairs, start, place, lambda done: done["spans"])
    return F.when(F.size(found) > 0, placed).otherwise(F.array().cast(_SPANS))


def pattern_spans(documents: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``base``: spans found by pattern, by start and then kind."""
    body = F.coalesce(F.col(text), F.lit(""))
    columns = [f"`{c}`" for c in documents.columns if c.lower() != "base"]
    found = documents.select(*columns, *[_matches(k, body).alias(f"_{k}") for k in PATTERNS])
    spans = [
        F.filter(_placed(body, f"_{kind}", F.lit(pattern), kind, rank), partial(_valid_span, kind))
        for rank, (kind, pattern) in enumerate(PATTERNS.items())
    ]
    return found.select(*columns, F.sort_array(F.concat(*spans)).alias("base"))


def disclosing_terms(found: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Terms that disclose an entity, per document they stand in.

    ``found`` comes from :func:`pattern_spans`, with the text. Returns key and
    ``terms``, only for documents that hold such a term.
    """
    padded = F.concat(F.lit(" "), F.col(text), F.lit(" "))
    near = found.where(F.size("base") > 0).select(padded.alias("_text"), F.explode("base").alias("_span"))
    left = F.greatest(F.col("_span.first") - CONTEXT, F.lit(0))
    before = F.substring("_text", left + 1, F.col("_span.first") + 1 - left)
    after = F.substring("_text", F.col("_span.last") + 2, F.lit(CONTEXT))
    terms = lambda c: F.regexp_extract_all(F.lower(c), F.lit(_TERM), F.lit(0))
    pairs = near.select(
        F.lower("_span.value").alias("entity"),
        F.xxhash64(before, after).alias("context"),
        F.xxhash64("_text").alias("text"),
        F.explode(F.array_distinct(F.concat(terms(before), terms(after)))).alias("term"),
    ).distinct()
    pairs = stored(pairs, "terms_in_contexts")
    total = F.lit(float(max(1, found.count())))
    # pmi(term, entity) / information(entity): 1 if the term never stands elsewhere.
    information = F.log(total / F.col("count"))

    def reveals(texts: str) -> Column:
        pmi = F.log(F.col("together") * total / (F.greatest(texts, "together") * F.col("count")))
        return (information > 0) & (pmi >= MAX_DISCLOSURE * information)

    together = pairs.groupBy("entity", "term").agg(F.count_distinct("context").alias("together"))
    near_any = pairs.groupBy("term").agg(F.count_distinct("text").alias("texts_near"))
    entities = pairs.groupBy("entity").agg(F.count_distinct("context").alias("count"))
    # A term stands in as many texts at least as it does near entities, so
    # common words are ruled out before the whole corpus is counted.
    possible = together.where(F.col("together") >= MIN_CONTEXTS).join(entities, "entity").join(near_any, "term")
    candidates = stored(possible.where(reveals("texts_near")), "terms_near_entities")
    wanted = broadcast_if_small(candidates.select("term").distinct(), MAX_BROADCAST_ROWS)
    corpus = found.select(
        F.col(key).alias("_key"),
        F.xxhash64(text).alias("_text"),
        F.explode(F.array_distinct(terms(F.concat(F.lit(" "), F.col(text), F.lit(" "))))).alias("term"),
    )
    places = stored(corpus.join(wanted, "term"), "terms_in_documents")
    counts = places.groupBy("term").agg(F.approx_count_distinct("_text", 0.02).alias("texts"))
    revealing = candidates.join(counts, "term").where(reveals("texts")).select("term").distinct()
    return places.join(revealing, "term").groupBy(F.col("_key").alias(key)).agg(F.sort_array(F.collect_set("term")).alias("terms"))


def _term_pattern(terms: Column) -> Column:
    return F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(terms, "|"), F.lit(r")(?![\p{L}\p{N}])"))


def find_private_data(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``base`` and ``terms`` spans of every document: where each starts and
    ends (code points, end exclusive), its kind and the text itself.

    Null texts have none; repeated rows are treated alike. ``key`` names a
    document. Other columns are dropped.
    """
    documents = documents.select(F.col(key).alias(key), F.col(text).alias("_body"))
    found = pattern_spans(documents, "_body")
    # Rows may share a key but not a text.
    which = F.xxhash64("_body")
    spans = stored(found.select(key, which.alias("_text"), "base"), "private_spans")
    terms = stored(disclosing_terms(found, key, "_body"), "disclosing_terms")
    marked = documents.join(broadcast_if_small(terms, MAX_BROADCAST_ROWS), key)
    marked = marked.withColumn("_pattern", _term_pattern(F.col("terms")))
    marked = marked.withColumn("_found", F.regexp_extract_all("_body", F.col("_pattern"), F.lit(0)))
    placed = marked.select(
        F.col(key).alias("_key"), which.alias("_of"), _placed(F.col("_body"), "_found", F.col("_pattern"), "term", len(PATTERNS)).alias("terms")
    ).dropDuplicates(["_key", "_of"])
    none = F.array().cast(_SPANS)
    return spans.join(placed, (F.col(key) == F.col("_key")) & (F.col("_text") == F.col("_of")), "left").select(
        key, "base", F.coalesce("terms", none).alias("terms")
    )


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _spans_in(text: Column) -> Column:
    """Valid spans of all patterns in a text, by start."""

    def of_kind(rank: int, kind: str) -> Column:
        placed = _bound(_matches(kind, text), lambda found: _placed(text, found, F.lit(PATTERNS[kind]), kind, rank))
        return F.filter(placed, partial(_valid_span, kind))

    return F.sort_array(F.concat(*[of_kind(rank, kind) for rank, kind in enumerate(PATTERNS)]))


def _replaced(text: Column, spans: Column) -> Column:
    """The text with marks for spans, which are sorted. Spans that overlap are
    replaced as one, by the mark of the longest."""
    kind = "array<struct<start:int,first:int,mark:string>>"

    def closed(state: Column) -> Column:
        piece = F.struct(state["start"].alias("start"), state["first"].alias("first"), state["mark"].alias("mark"))
        return F.array_append(state["done"], piece).cast(kind)

    def merge(state: Column, span: Column) -> Column:
        overlaps = span["first"] < state["last"]
        size = span["last"] - span["first"]
        return F.struct(
            F.when(overlaps, state["start"]).otherwise(state["last"]).alias("start"),
            F.when(overlaps, state["first"]).otherwise(span["first"]).alias("first"),
            F.greatest(state["last"], span["last"]).alias("last"),
            F.when(overlaps & (size <= state["longest"]), state["mark"])
            .otherwise(F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">")))
            .alias("mark"),
            F.when(overlaps, F.greatest(state["longest"], size)).otherwise(size).alias("longest"),
            F.when(overlaps, state["done"]).otherwise(closed(state)).alias("done"),
        )

    def written(parts: Column, state: Column) -> Column:
        # Pieces are cut from short parts, as finding a place in a long text takes long.
        def between(first: Column, last: Column) -> Column:
            part = F.shiftright(first, PART_BITS)
            near = F.slice(parts, part + 1, F.shiftright(last, PART_BITS) - part + 1)
            return F.substring(F.array_join(near, ""), first % (1 << PART_BITS) + 1, last - first)

        pieces = F.transform(closed(state), lambda p: F.concat(between(p["start"], p["first"]), p["mark"]))
        return F.concat(F.array_join(pieces, ""), between(state["last"], F.length(text)))

    zero = F.lit(0)
    start = F.struct(
        zero.alias("start"), zero.alias("first"), zero.alias("last"), F.lit("").alias("mark"), zero.alias("longest"), F.array().cast(kind).alias("done")
    )
    parts = F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{1 << PART_BITS}}}"), F.lit(0))
    return _bound(parts, lambda p: F.aggregate(spans, start, merge, lambda state: written(p, state)))


def _cleared(text: Column) -> Column:
    """Replaces patterns until none is left: what stands beside a replaced
    span may be valid only without it."""

    def again(state: Column, _: Column) -> Column:
        once = _bound(
            _spans_in(state["text"]),
            lambda spans: F.when(F.size(spans) > 0, F.struct(_replaced(state["text"], spans).alias("text"), F.lit(True).alias("open"))).otherwise(
                F.struct(state["text"].alias("text"), F.lit(False).alias("open"))
            ),
        )
        return F.when(state["open"], once).otherwise(state)

    # The shortest match has five characters, so there are no more steps.
    steps = F.sequence(F.lit(0), (F.length(text) / 5).cast("int"))
    return F.aggregate(steps, F.struct(text.alias("text"), F.lit(True).alias("open")), again, lambda state: state["text"])


def remove_private_data(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The same documents with personal data replaced by ``<EMAIL>``,
    ``<CARD>``, ``<IP>`` and ``<PHONE>`` and disclosing terms by ``<TERM>``.

    Null texts stay null; all columns and rows are kept.
    """
    found = pattern_spans(documents.select(F.col(key).alias(key), F.col(text).alias("_body")), "_body")
    terms = stored(disclosing_terms(found, key, "_body"), "disclosing_terms").select(
        F.col(key).alias("_key"), _term_pattern(F.col("terms")).alias("_pattern")
    )
    joined = documents.join(broadcast_if_small(terms, MAX_BROADCAST_ROWS), F.col(key) == F.col("_key"), "left")
    body = F.coalesce(F.col(text), F.lit(""))
    named = _bound(
        F.regexp_extract_all(body, F.col("_pattern"), F.lit(0)), lambda m: _placed(body, m, F.col("_pattern"), "term", len(PATTERNS))
    )
    named = F.when(F.col("_pattern").isNotNull(), named).otherwise(F.array().cast(_SPANS))
    out = joined.withColumn("_spans", F.sort_array(F.concat(_spans_in(body), named)))
    out = out.withColumn("_clean", F.when(F.size("_spans") > 0, _replaced(body, F.col("_spans"))))
    clean = F.when(F.col("_clean").isNull(), F.col(text)).otherwise(_cleared(F.col("_clean")))
    return out.select(*[clean.alias(c) if c == text else F.col(f"`{c}`") for c in documents.columns])


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"].cast("string"), s["last"].cast("string"))), ","
    )


def count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
