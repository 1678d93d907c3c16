"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the expected number of its copies. Among all rates
between 0 and ``MAX_COPIES`` that give each source its target of words, those
closest to one copy each (in relative entropy) tilt exponentially with the
document's size. The tilt of each source solves a convex dual problem, by
Newton steps whose sums Spark takes over all documents. Rates become whole
copies such that rounding errors cancel within each source.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from diskfleet.llm.common import SPACE_CLASS, stored
from diskfleet.operators.sizing import broadcast_if_small

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mix, as a share of all words.
TOTAL_SHARE = 1.5
MAX_COPIES = 2
#: Newton steps stop at this relative error of every source's words.
TOLERANCE = 1e-6
MAX_STEPS = 60
#: Documents rounded together by one task.
BUCKET_ROWS = 5_000
MAX_BROADCAST_SOURCES = 100_000


def source_targets(sources: DataFrame, weights=WEIGHTS, total_share: float = TOTAL_SHARE) -> DataFrame:
    """Adds ``target`` to a table of one row per source with its words.

    Shares follow the weights; what would exceed ``MAX_COPIES`` times a source
    goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(w) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights))
    df = sources.withColumn("_weight", weight).withColumn("_most", MAX_COPIES * F.col("source_size"))
    # In this order, sources reach their limit one after the other as the level rises.
    by_level = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = total_share * F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(before), F.lit(0))
    level = rest / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
    df = df.withColumn("_level", level)
    df = df.withColumn("_level", F.max(F.when(F.col("_level") * F.col("_weight") <= F.col("_most"), F.col("_level"))).over(everything))
    target = F.least(F.col("_most").cast("double"), F.coalesce(F.col("_level") * F.col("_weight"), F.col("_most").cast("double")))
    return df.withColumn("target", target).drop("_weight", "_most", "_level")


def _rate(tilt: Column, size: Column, mean: Column) -> Column:
    """Copies between 0 and MAX_COPIES, 1 without a tilt."""
    return MAX_COPIES / (1 + (MAX_COPIES - 1) * F.exp(-tilt * size / mean))


def solve_tilts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds ``tilt`` to the sources, so that their rates give their targets.

    Raises ArithmeticError, naming a source, where no tilt is found in time.
    """
    # Equal sizes contribute equally, so they are counted once for all steps.
    counted = stored(sized.where("size > 0").groupBy("source", "size").count(), "size_counts")
    state = targets.withColumns({"tilt": F.lit(0.0), "_low": F.lit(-1e9), "_high": F.lit(1e9)})
    state = stored(state, "tilts")
    for _ in range(MAX_STEPS):
        known = broadcast_if_small(state.select(F.col("source").alias("_of"), "tilt", "_mean"), MAX_BROADCAST_SOURCES)
        terms = counted.join(known, F.col("source").eqNullSafe(F.col("_of")))
        rate = _rate(F.col("tilt"), F.col("size"), F.col("_mean"))
        slope = rate * (1 - rate / MAX_COPIES) * F.col("size") / F.col("_mean")
        sums = terms.groupBy("_of").agg(
            F.sum(F.col("count") * F.col("size") * rate).alias("_words"),
            F.sum(F.col("count") * F.col("size") * slope).alias("_slope"),
        )
        joined = state.join(sums, F.col("source").eqNullSafe(F.col("_of")), "left")
        error = F.coalesce(F.col("_words") - F.col("target"), F.lit(0.0))
        low = F.when(error <= 0, F.col("tilt")).otherwise(F.col("_low"))
        high = F.when(error >= 0, F.col("tilt")).otherwise(F.col("_high"))
        reach = 1 + F.abs("tilt")  # far from the solution the slope vanishes
        step = F.greatest(-reach, F.least(reach, F.coalesce(F.try_divide(-error, "_slope"), -F.signum(error) * reach)))
        moved = F.col("tilt") + step
        inside = F.when((moved > low) & (moved < high), moved).otherwise((low + high) / 2)
        done = F.abs(error) <= TOLERANCE * F.greatest("target", F.lit(1.0))
        following = joined.select(
            *targets.columns,
            F.when(done | F.col("_full"), F.col("tilt")).otherwise(inside).alias("tilt"),
            low.alias("_low"),
            high.alias("_high"),
            (done | F.col("_full")).alias("_done"),
        )
        state = stored(following, "tilts")
        open_sources = state.where(~F.col("_done")).select("source")
        if open_sources.isEmpty():
            return state.select(*targets.columns, "tilt")
        state = state.drop("_done")
    name = open_sources.first().source
    raise ArithmeticError(f"no rates found within {MAX_STEPS} steps that give source {name!r} its target")


def _round_copies(group: pa.Table) -> pa.Table:
    """Whole copies, large documents first, each making up for the errors before."""
    group = group.sort_by([("size", "descending"), ("_key", "ascending"), ("_hash", "ascending")])
    copies, owed = np.zeros(len(group), dtype=np.int64), 0.0
    for i, (size, rate) in enumerate(zip(group["size"].to_pylist(), group["_rate"].to_pylist())):
        owed += rate * size
        if size:
            copies[i] = min(MAX_COPIES, max(0, round(owed / size)))
            owed -= copies[i] * size
    return group.append_column("copies", pa.array(copies))


def mix_sources(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """Number of copies of every document: key, ``source``, ``size`` (words),
    ``source_size``, ``target`` (of its source), ``copies`` and the columns
    named in ``carried``.

    Null texts have size 0 and no copies; a null source is a source. Every row
    counts for itself, also where keys are null or repeated. Reruns give the
    same copies.
    """
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(f"[^{SPACE_CLASS[1:-1]}]++")), F.lit(0)).cast("long")
    sized = documents.select(
        F.col(key).alias("_key"), F.col(source).alias("source"), size.alias("size"), F.xxhash64(text).alias("_hash"), *carried
    )
    sized = stored(sized, "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_rows"))
    targets = source_targets(sources, weights, total_share)
    targets = targets.withColumn("_mean", F.greatest(F.col("source_size") / F.col("_rows"), F.lit(1.0)))
    full = F.col("target") >= (MAX_COPIES - 1e-9) * F.col("source_size")
    tilts = solve_tilts(sized, stored(targets.withColumn("_full", full), "targets"))
    tilts = broadcast_if_small(tilts.withColumnRenamed("source", "_of"), MAX_BROADCAST_SOURCES)
    rated = sized.join(tilts, F.col("source").eqNullSafe(F.col("_of")))
    rate = F.when(F.col("_full"), F.lit(float(MAX_COPIES))).otherwise(_rate(F.col("tilt"), F.col("size"), F.col("_mean")))
    # Rows without a key are dealt by their text.
    dealt = F.when(F.col("_key").isNull(), F.xxhash64("_hash")).otherwise(F.xxhash64("_key"))
    bucket = F.pmod(dealt, F.ceil(F.col("_rows") / BUCKET_ROWS))
    rated = rated.select(
        "_key", "source", "size", "source_size", "target", "_hash", *carried, rate.alias("_rate"), bucket.alias("_bucket")
    )
    rounded = rated.groupBy("source", "_bucket").applyInArrow(
        _round_copies, StructType([*rated.schema.fields, StructField("copies", LongType())])
    )
    return rounded.select(F.col("_key").alias(key), "source", "size", "source_size", "target", "copies", *carried)
