"""Sharding along a Hilbert curve, so that each shard holds a compact part of the metadata space.

Several metadata columns are cut into ranges of about equal row counts, the cells
that they form are ordered along a Hilbert curve, and the order is cut into runs of
equal length. Readers that filter on any of the columns then skip most shards by
their value ranges. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from .shared import written


def curve_position(cell: tuple[int, ...], bits: int) -> int:
    """Position of a cell along the Hilbert curve through a grid of ``2**bits`` cells a side."""
    x = list(cell)
    for level in range(bits - 1, 0, -1):
        bit = 1 << level
        for i in range(len(x)):
            if x[i] & bit:
                x[0] ^= bit - 1
            else:
                swap = (x[0] ^ x[i]) & (bit - 1)
                x[0], x[i] = x[0] ^ swap, x[i] ^ swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = 0
    for level in range(bits - 1, 0, -1):
        if x[-1] >> level & 1:
            turn ^= (1 << level) - 1
    position = 0
    for level in range(bits - 1, -1, -1):
        for value in x:
            position = position << 1 | ((value ^ turn) >> level & 1)
    return position


def _value(df: DataFrame, name: str) -> Column:
    """What a dimension is ordered by: its number, or its whole text."""
    return F.col(name).cast("double" if isinstance(df.schema[name].dataType, NumericType) else "string")


def _text_bounds(df: DataFrame, value: Column, parts: int) -> list[str | None]:
    """The texts that end the first ``parts`` - 1 of ``parts`` ranges of about equal row counts.

    Distinct texts are sorted in ranges of their own, so no task holds them all.
    """
    counts = df.select(value.alias("value")).where("value is not null").groupBy("value").agg(F.count("*").alias("rows"))
    ranged = written(counts.repartitionByRange("value").withColumn("range", F.spark_partition_id()), "texts")
    sums = ranged.groupBy("range").agg(F.sum("rows").alias("held"))
    before = F.coalesce(F.sum("held").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("held").over(Window.partitionBy(F.lit(1)))
    within = F.sum("rows").over(Window.partitionBy("range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    summed = ranged.join(F.broadcast(sums.select("range", before.alias("before"), total.alias("total"))), "range")
    reached = summed.select("value", ((F.col("before") + within) * parts).alias("reached"), "total")
    return list(reached.agg(*[F.min(F.when(F.col("reached") >= F.col("total") * k, F.col("value"))) for k in range(1, parts)]).first())


def hilbert_shards(df: DataFrame, id_col: str, dimensions: list[str], shards: int, bits: int = 4, slice_rows: int = 100_000) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Row counts of shards differ by one at most. Null dimensions count as lowest; rows
    of one cell follow a hash of their id, so a cell that holds much of the table is
    numbered in slices. Existing columns ``shard`` and ``slot`` are replaced. An empty
    table gives an empty result.
    """
    kept = [c for c in df.columns if c not in ("shard", "slot")]
    parts = 2**bits
    values = {name: _value(df, name) for name in dimensions}
    numbers = [name for name in values if isinstance(df.schema[name].dataType, NumericType)]
    total, *stats = df.agg(F.count("*"), *[F.percentile_approx(values[name], [k / parts for k in range(1, parts)], 10_000) for name in numbers]).first()
    ends = dict(zip(numbers, stats))
    cell = F.lit(0)
    for name, value in values.items():
        bounds = ends[name] if name in ends else _text_bounds(df, value, parts)
        part = sum((F.coalesce(value > F.lit(b), F.lit(False)).cast("int") for b in bounds or []), F.lit(0))
        cell = cell * parts + part
    along = ",".join(str(curve_position(c, bits)) for c in product(range(parts), repeat=len(dimensions)))
    placed = df.select(F.struct(*kept).alias("row"), F.element_at(F.expr(f"array({along})"), cell + 1).alias("cell"),
                       F.shiftrightunsigned(F.xxhash64(id_col), 1).alias("spread"), F.col(id_col).alias("id"))
    each = max(1, min(slice_rows, total // 2_000))
    cells = placed.groupBy("cell").agg(F.ceil(F.count("*") / each).alias("slices"))
    sliced = written(placed.join(F.broadcast(cells), "cell").withColumn("slice", F.floor(F.col("spread") / (2.0**63) * F.col("slices"))).drop("slices"), "cells")
    counted = sliced.groupBy("cell", "slice").agg(F.count("*").alias("rows"))
    before = Window.orderBy("cell", "slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counted.select("cell", "slice", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    rank = F.col("start") + F.row_number().over(Window.partitionBy("cell", "slice").orderBy("spread", "id")) - 1
    ranked = sliced.join(starts, ["cell", "slice"]).withColumn("rank", rank)
    shard = F.expr(f"rank * {shards}L div {max(total, 1)}L")
    numbered = ranked.withColumn("shard", shard.cast("int"))
    first = F.expr(f"(shard * {max(total, 1)}L + {shards - 1}L) div {shards}L")
    return numbered.select("row.*", "shard", (F.col("rank") - first).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to a folder of its own below ``path``, its rows in slot order."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
