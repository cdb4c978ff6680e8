"""Realised profit by matching what was sold with what was bought, first in, first out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.packing import packed, unpacked
from ..operators.logs import mark
from ..session import checkpoint_root

#: Blocks whose legs are summed before anything is ordered, about an hour.
SPAN = 1_800

POSITION = ["address", "token_id"]


def fifo_realized_pnl(legs: DataFrame) -> DataFrame:
    """Per address and token: matched and open shares with the cash that belongs to them.

    The n-th share bought meets the n-th share sold, so the matched shares are the first
    ones of either side, as many as the smaller side has. ``legs`` need ``block_number``.
    Only the span of blocks in which a side's matched shares end is ordered leg by leg;
    a busy position is never sorted as a whole. Legs without shares take no part.
    """
    side, ids = [*POSITION, "bought"], {c: packed(F.col(c)) for c in POSITION}
    sized = legs.where(F.col("signed_shares") != 0).withColumns(ids).select(
        *POSITION, "block_number", "log_index", "transaction_hash", (F.col("signed_shares") > 0).alias("bought"),
        F.abs("signed_shares").alias("shares"), F.col("signed_usd").alias("cash"), F.floor(F.col("block_number") / SPAN).alias("span"))
    spans = sized.groupBy(*side, "span").agg(F.sum("shares").alias("shares"), F.sum("cash").alias("cash"))
    position = Window.partitionBy(*POSITION)
    total = lambda bought: F.sum(F.when(F.col("bought") == bought, F.col("shares")).otherwise(0.0)).over(position)
    upto = F.sum("shares").over(Window.partitionBy(*side).orderBy("span").rowsBetween(Window.unboundedPreceding, 0))
    placed = spans.withColumns({"bought_shares": total(True), "sold_shares": total(False)}).withColumns(
        {"matched": F.least("bought_shares", "sold_shares"), "before": upto - F.col("shares")})
    ended = F.col("before") + F.col("shares") <= F.col("matched")
    cut = F.when(~ended & (F.col("before") < F.col("matched")), F.struct("bought", "span", "before", "matched"))
    positions = placed.groupBy(*POSITION).agg(
        F.first("bought_shares").alias("bought_shares"), F.first("sold_shares").alias("sold_shares"), F.sum("cash").alias("cash_total"),
        F.sum(F.when(ended & (F.col("before") < F.col("matched")), F.col("cash")).otherwise(0.0)).alias("realized"), F.collect_list(cut).alias("cuts"))
    checkpoint_root(legs.sparkSession)
    positions = positions.checkpoint()

    cuts = positions.select(*POSITION, F.inline("cuts"))
    place = [*side, "span"]
    near, marked = mark(sized, cuts.select(F.xxhash64(*place).alias("key")), *place)
    within = F.sum("shares").over(Window.partitionBy(*side).orderBy("block_number", "log_index", "transaction_hash").rowsBetween(Window.unboundedPreceding, 0))
    room = F.col("matched") - F.col("before") - (F.col("upto") - F.col("shares"))
    part = F.greatest(F.lit(0.0), F.least(F.col("shares"), room)) / F.col("shares")
    partly = near.where(marked).select(sized.columns).join(cuts, place).withColumn("upto", within).select(*POSITION, (F.col("cash") * part).alias("realized"))

    sums = positions.drop("cuts").unionByName(partly, allowMissingColumns=True).groupBy(*POSITION).agg(
        *[F.sum(c).alias(c) for c in ("bought_shares", "sold_shares", "cash_total", "realized")])
    return sums.select(
        *[unpacked(F.col(c)).alias(c) for c in POSITION], F.least("bought_shares", "sold_shares").alias("matched_shares"), F.col("realized").alias("realized_usd"),
        (F.col("bought_shares") - F.col("sold_shares")).alias("open_shares"), (F.col("cash_total") - F.col("realized")).alias("open_usd"))
