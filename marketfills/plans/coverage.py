"""Block ranges that loads passed before all their fills had landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.constants import stream_name
from ..operators import logs as L

MODES = ("v2", "v1", "all")
KEY = ["transaction_hash", "log_index"]
#: Blocks are joined with the ranges that overlap their part of the chain.
PART = 10_000


def passed_ranges(progress: DataFrame) -> DataFrame:
    """``[low, high)`` of blocks that each stream passed with the commits of one moment.

    A commit passes the blocks below its next block that no earlier one had passed, so
    the ranges of a stream never overlap.
    """
    moments = progress.where(F.col("stream").isin(*map(stream_name, MODES))).groupBy("stream", F.col("committed_at").alias("passed_at")).agg(F.max("next_block").alias("high"))
    earlier = Window.partitionBy("stream").orderBy("passed_at").rowsBetween(Window.unboundedPreceding, -1)
    return moments.withColumn("low", F.coalesce(F.max("high").over(earlier), F.lit(0))).where("low < high")


def load_coverage(landings: DataFrame, progress: DataFrame) -> DataFrame:
    """Per stream and moment, the fills it missed by passing their blocks too early.

    ``landings`` are classified logs with the span of time in which each was its key's
    latest landing. A fill is missed if its key was no fill of the stream's mode yet when
    the stream passed its block; it is still missing if no other stream caught it.
    """
    decoded = landings.where(F.col("reject_reason").isNull())
    modes = F.array_compact(F.array(*[F.when(L.in_mode(mode), F.lit(stream_name(mode))) for mode in MODES]))
    fills = decoded.select(*KEY, "block_number", "landed_at", "until", F.explode(modes).alias("stream"))
    ranges = passed_ranges(progress).withColumn("part", F.explode(F.sequence(F.floor(F.col("low") / PART), F.floor((F.col("high") - 1) / PART))))
    current = fills.where(F.col("until").isNull()).select(*KEY, "block_number", "stream", F.floor(F.col("block_number") / PART).alias("part"))
    passed = current.join(ranges, ["stream", "part"]).where((F.col("block_number") >= F.col("low")) & (F.col("block_number") < F.col("high")))
    then = fills.select(*KEY, "stream", "landed_at", "until").alias("then")
    held = (F.col("then.landed_at") <= F.col("passed_at")) & (F.col("then.until").isNull() | (F.col("then.until") > F.col("passed_at")))
    same = [F.col(f"p.{c}") == F.col(f"then.{c}") for c in (*KEY, "stream")]
    seen = passed.alias("p").join(then, [*same, held], "left").select("p.*", F.col("then.landed_at").isNull().alias("missed"))
    by_fill = seen.groupBy(*KEY, "block_number").agg(
        F.collect_list(F.when(F.col("missed"), F.struct("stream", "passed_at"))).alias("missed_by"), F.bool_and("missed").alias("still"))
    return by_fill.select("block_number", "still", F.inline("missed_by")).groupBy("stream", "passed_at").agg(
        F.min("block_number").alias("from_block"), (F.max("block_number") + 1).alias("to_block"),
        F.count("*").alias("missed_fills"), F.count_if("still").alias("still_missing"))
