"""The CSV landing feed: raw lines of landed files, parsed with Spark.

Each landed file arrives as rows ``(file_name, line_no, line, landed_at)``.
Line 1 of a file is its header; data lines bind their fields by header name,
so files may order their columns freely or carry extra ones. Fields split on
commas without quoting. A data line whose field count differs from its
header's is quarantined with a reason instead of being guessed at.

Scale: headers (one row per file) are joined to the data lines on
``file_name``. A single file can be very large, so the header side is
broadcast when its row count is below a checked bound; above it the join
shuffles and adaptive execution splits skewed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diskfleet.functions import decimal_number, integral_number, parse_day, strip_carriage_return
from diskfleet.operators.sizing import broadcast_if_small
from diskfleet.sources.schema import DATA_COLUMN_NAMES, DATA_COLUMN_TYPES
from diskfleet.sources.sinks import shared_root

# Headers are broadcast to the data lines when there are at most this many
# landed files; each header row is a few hundred bytes.
MAX_BROADCAST_HEADERS = 200_000


def _split(line):
    return F.split(line, ",", -1)


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: header text and its trimmed field names."""
    return lines.where(F.col("line_no") == 1).select(
        "file_name",
        strip_carriage_return("line").alias("header"),
        F.transform(_split(strip_carriage_return("line")), lambda x: F.trim(x)).alias(
            "header_fields"
        ),
    )


def _missing_columns(required: list[str]):
    return F.filter(
        F.array(*[F.lit(c) for c in required]),
        lambda c: ~F.array_contains(F.col("header_fields"), c),
    )


def inspect_headers(hdr: DataFrame, required: list[str] | None = None) -> tuple[int, object]:
    """(number of files, first file lacking a required column or None), in
    one pass over the header lines."""
    missing = _missing_columns(required or DATA_COLUMN_NAMES)
    bad = F.when(F.size(missing) > 0, F.struct(F.col("file_name"), missing.alias("missing")))
    row = hdr.agg(F.count(F.lit(1)).alias("n"), F.first(bad, ignorenulls=True).alias("bad")).first()
    return row["n"], row["bad"]


def check_headers(hdr: DataFrame, required: list[str] | None = None) -> int:
    """Raises naming the first required column that a header lacks;
    returns the number of files."""
    n, bad = inspect_headers(hdr, required)
    if bad is not None:
        raise ValueError(
            f"header of {bad['file_name']} lacks required column(s): " + ", ".join(bad["missing"])
        )
    return n


def bind_lines(lines: DataFrame, hdr: DataFrame, files: int | None = None) -> DataFrame:
    """Data lines joined to their header, with field counts and validity.
    ``files``, when known, is the number of headers; it decides the
    broadcast without another pass."""
    data = lines.where(F.col("line_no") > 1).select(
        "file_name",
        "line_no",
        "landed_at",
        strip_carriage_return("line").alias("text"),
    )
    # Where each column stands in the file's lines, null if it is missing.
    places = F.transform(
        F.array(*[F.lit(c) for c in DATA_COLUMN_NAMES]),
        lambda c: F.array_position(F.col("header_fields"), c).cast("int"),
    )
    side = hdr.select(
        "file_name", "header_fields", F.transform(places, lambda p: F.when(p > 0, p)).alias("places")
    )
    if files is None:
        side = broadcast_if_small(side, MAX_BROADCAST_HEADERS)
    elif files <= MAX_BROADCAST_HEADERS:
        side = F.broadcast(side)
    bound = data.join(side, "file_name", "left")
    fields = _split(F.col("text"))
    return (
        bound.withColumn("fields", fields)
        .withColumn(
            "reason",
            F.when(F.col("header_fields").isNull(), F.lit("no_header"))
            .when(F.col("text") == "", F.lit("empty_line"))
            .when(F.size("fields") != F.size("header_fields"), F.lit("field_count")),
        )
    )


def typed_rows(bound: DataFrame) -> DataFrame:
    """Valid bound lines typed into drive-day columns (day typed)."""
    # Fields are picked in a step of their own. Picked inside each column's
    # parser, they make code too large for the JVM to compile.
    # try_element_at: the optimizer may evaluate this before the validity
    # filter, on lines with fewer fields than the header.
    trimmed = bound.where(F.col("reason").isNull()).withColumn("fields", F.transform("fields", lambda f: F.trim(f)))
    lines = trimmed.select(
        "file_name",
        "line_no",
        "landed_at",
        *[
            F.try_element_at("fields", F.get("places", F.lit(i))).alias(name)
            for i, name in enumerate(DATA_COLUMN_NAMES)
        ],
    )
    cols = []
    for name in DATA_COLUMN_NAMES:
        text = F.col(name)
        t = DATA_COLUMN_TYPES[name]
        if name == "date":
            cols.append(parse_day(text).alias("day"))
        elif t in ("int", "bigint"):
            cols.append(integral_number(text, t).alias(name))
        elif t == "double":
            cols.append(decimal_number(text).alias(name))
        else:
            cols.append(F.nullif(text, F.lit("")).alias(name))
    return lines.select("file_name", "line_no", "landed_at", *cols)


def quarantined_lines(bound: DataFrame) -> DataFrame:
    """Bound lines that are not valid, with their reason."""
    return bound.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "landed_at", F.col("text").alias("line"), "reason"
    )


def parse_csv_lines(lines: DataFrame, validate: bool = True) -> tuple[DataFrame, DataFrame]:
    """Parses landed CSV lines; returns (typed rows, quarantined lines)."""
    hdr = headers(lines)
    files = check_headers(hdr) if validate else inspect_headers(hdr)[0]
    bound = bind_lines(lines, hdr, files)
    return typed_rows(bound), quarantined_lines(bound)


def file_manifest(lines: DataFrame) -> DataFrame:
    """Per landed file: header, line counts, CR endings and repeated files.

    Files are compared by a fingerprint: line count plus two XOR folds of
    per-line hashes of (line_no, text), folded in one aggregate without
    collecting any lines.
    """
    clean = lines.select(
        "file_name",
        "line_no",
        "landed_at",
        strip_carriage_return("line").alias("text"),
        F.col("line").endswith("\r").alias("has_cr"),
    )
    all_headers = headers(lines)
    files, _ = inspect_headers(all_headers)
    hdr = all_headers.select(
        "file_name", "header", F.size("header_fields").cast("int").alias("columns")
    )

    def per_file_side(side: DataFrame) -> DataFrame:
        # At most one row per landed file.
        return F.broadcast(side) if files <= MAX_BROADCAST_HEADERS else side

    counted = clean.join(per_file_side(hdr), "file_name", "left")
    is_data = F.col("line_no") > 1
    valid = is_data & (F.size(_split(F.col("text"))) == F.col("columns"))
    per_file = counted.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.first("header", ignorenulls=True).alias("header"),
        F.first("columns", ignorenulls=True).alias("columns"),
        F.count_if(is_data).alias("data_lines"),
        F.count_if(valid).alias("valid_lines"),
        F.bool_or("has_cr").alias("crlf"),
        F.count(F.lit(1)).alias("n_lines"),
        F.bit_xor(F.xxhash64("line_no", "text")).alias("fingerprint"),
        F.bit_xor(F.hash("text", "line_no")).alias("fingerprint2"),
    )
    # One row per file, read by every step below: checkpointed once so the
    # lines are not aggregated again for each of them.
    shared_root(lines.sparkSession)
    per_file = per_file.checkpoint()
    # Files with equal fingerprints are copies of each other, so the smallest
    # other file of the group is the candidate: the group minimum, or for the
    # minimum itself the second smallest. No pairs within a group are formed.
    key = ["n_lines", "fingerprint", "fingerprint2"]
    fp = per_file.select("file_name", *key)
    first = fp.groupBy(*key).agg(F.min("file_name").alias("first"))
    second = (
        fp.join(first, key)
        .where(F.col("file_name") != F.col("first"))
        .groupBy(*key)
        .agg(F.min("file_name").alias("second"))
    )
    candidates = (
        fp.join(first, key)
        .join(second, key)
        .select(
            "file_name",
            "n_lines",
            F.when(F.col("file_name") == F.col("first"), F.col("second"))
            .otherwise(F.col("first"))
            .alias("other"),
        )
    )
    # Confirm each candidate line by line, so a hash collision never marks two
    # different files as the same.
    la = clean.select("file_name", "line_no", "text")
    lb = clean.select(F.col("file_name").alias("other"), "line_no", F.col("text").alias("other_text"))
    matched = (
        la.join(per_file_side(candidates), "file_name")
        .join(lb, ["other", "line_no"])
        .where(F.col("text") == F.col("other_text"))
        .groupBy("file_name", "other", "n_lines")
        .agg(F.count(F.lit(1)).alias("same_lines"))
        .where(F.col("same_lines") == F.col("n_lines"))
        .select("file_name", F.col("other").alias("same_as"))
    )
    return per_file.join(matched, "file_name", "left").select(
        "file_name",
        "landed_at",
        "header",
        F.col("columns").cast("int").alias("columns"),
        "data_lines",
        "valid_lines",
        (F.col("data_lines") - F.col("valid_lines")).alias("quarantined_lines"),
        F.coalesce(F.col("crlf"), F.lit(False)).alias("crlf"),
        "same_as",
    )
