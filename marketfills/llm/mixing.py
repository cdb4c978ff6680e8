"""Mixing sources to target weights with whole documents.

Every source gets a target amount of words. A document is then taken
``target / source size`` times on average: the whole part is certain, the
fraction is settled by pivotal sampling. Two fractional documents of a source
exchange words, in a random direction that keeps both expectations, until one of
them has a whole number of copies; so the source's amount never moves. Groups of
documents do this next to each other, and what each has left over meets in the
next level of a reduction tree. At most one document per source stays fractional
and is rounded to the nearer side.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .shared import WORD, table_of, written

MOST = 3
DRAWN = "id long, size long, source string, leaf long, copies int, part double"


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = MOST) -> DataFrame:
    """``target`` words for every row (source, source_size), one row per source.

    Sources in code-point order, null last, take the weights in turn and share the
    total of all sizes. No target exceeds ``most`` times its source's size; what is
    cut goes to the others by weight. Targets are ``min(most * size, level * weight)``:
    in order of ``most * size / weight``, the sources before the first that the level
    does not fill are full.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    held = sources.withColumn("weight", F.element_at(cycle, (F.row_number().over(order) - 1) % len(weights) + 1))
    held = held.withColumn("cap", F.col("source_size") * float(most)).withColumn("full_at", F.col("cap") / F.col("weight"))
    by_level = Window.orderBy("full_at", "weight", F.col("source").isNull(), F.col("source").cast("binary"))
    below, from_here = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy(F.lit(1)))
    held = held.withColumn("level", (total - F.coalesce(F.sum("cap").over(below), F.lit(0.0))) / F.sum("weight").over(from_here))
    first = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(Window.partitionBy(F.lit(1)))
    return held.select("source", "source_size", F.least("cap", F.col("weight") * F.coalesce(first["level"], F.col("full_at"))).alias("target"))


def _settle(seed: int, last: bool):
    def settle(group: pa.Table) -> pa.Table:
        group = group.sort_by([("id", "ascending"), ("size", "ascending")])
        ids, size = group.column("id").to_pylist(), group.column("size").to_pylist()
        part, copies = group.column("part").to_pylist(), group.column("copies").to_pylist()
        leaf = group.column("leaf")[0].as_py()
        draws = np.random.default_rng([seed, abs(ids[0] or 0), len(ids), abs(leaf)]).random(len(ids))
        a = None
        for b in range(len(ids)):
            if part[b] is None:
                continue
            if a is None:
                a = b
                continue
            words_a, words_b = part[a] * size[a], part[b] * size[b]
            room_a, room_b = size[a] - words_a, size[b] - words_b
            to_a, to_b = min(words_b, room_a), min(words_a, room_b)
            if draws[b] * (to_a + to_b) < to_b:
                words_a, words_b, a_done = words_a + to_a, words_b - to_a, room_a <= words_b
                a_copies, b_copies = 1, 0
            else:
                words_a, words_b, a_done = words_a - to_b, words_b + to_b, words_a <= room_b
                a_copies, b_copies = 0, 1
            if a_done:
                copies[a], part[a], part[b], a = copies[a] + a_copies, None, words_b / size[b], b
            else:
                copies[b], part[b], part[a] = copies[b] + b_copies, None, words_a / size[a]
        if last and a is not None:
            copies[a], part[a] = copies[a] + int(part[a] >= 0.5), None
        return table_of(DRAWN, id=ids, size=size, source=group.column("source"), leaf=group.column("leaf"), copies=copies, part=part)

    return settle


def mix_to_weights(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                   weights: tuple[float, ...] = (5, 2, 1), leaf_rows: int = 5_000, seed: int = 7) -> DataFrame:
    """How often to take every document so that sources reach their weights.

    Returns ``id_col`` (long), ``size`` (words of the text; null: 0), ``source``,
    ``source_size``, ``target``, ``copies`` and ``taken`` (size times copies; copies
    never exceed 3). Null sources form a source of their own, documents without
    words are taken once, and an empty table gives an empty result. Reruns over the
    same rows with the same ``seed`` agree.
    """
    sized = written(docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                                F.col(source_col).cast("string").alias("source")), "sizes")
    held = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    sources = written(source_targets(held.select("source", "source_size"), weights).join(held.select(F.col("source").alias("s"), "rows"), F.col("source").eqNullSafe(F.col("s"))).drop("s"), "sources")
    placed = sized.join(sources.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
    wanted = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    leaves = F.ceil(F.col("rows") / leaf_rows)
    drawn = placed.select("id", "size", "source", F.pmod(F.xxhash64("id"), leaves).alias("leaf"), F.floor(wanted).cast("int").alias("copies"),
                          F.when((wanted - F.floor(wanted) > 1e-9), wanted - F.floor(wanted)).alias("part"))
    levels, width = [], -(-(sources.agg(F.max("rows")).first()[0] or 0) // leaf_rows)
    while True:
        drawn = written(drawn.groupBy("source", "leaf").applyInArrow(_settle(seed + len(levels), width <= 1), DRAWN), "drawn")
        levels.append(drawn.where("part is null"))
        if width <= 1:
            break
        drawn, width = drawn.where("part is not null").withColumn("leaf", F.floor(F.col("leaf") / leaf_rows)), -(-width // leaf_rows)
    done = levels[0]
    for level in levels[1:]:
        done = done.union(level)
    named = sources.select(F.col("source").alias("s"), "source_size", "target")
    return done.join(named, F.col("source").eqNullSafe(F.col("s"))).select(
        F.col("id").alias(id_col), "size", "source", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
