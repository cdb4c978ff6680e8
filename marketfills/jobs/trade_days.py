"""The stored trades table, kept up to date day by day."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.trades import TRADE_COLUMNS
from ..session import path_exists

KEY = ("transaction_hash", "log_index")
CHANGES = "day date, inserted long, updated long, deleted long, rows long"
UNTIMED = "__HIVE_DEFAULT_PARTITION__"


class TradeDays:
    """Trades by UTC day under ``root``; trades without time form a day of their own.

    A refresh writes the days that changed as new folders, then records which folder
    now holds each of them. Readers open just the recorded folders: other days' files
    stay as they are, and a refresh that stops half-way changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def folders(self) -> list[str]:
        """The folders that hold the table now, one per day with trades."""
        if not path_exists(self.spark, f"{self.root}/days"):
            return []
        newest = self.spark.read.parquet(f"{self.root}/days").groupBy("day").agg(F.max(F.struct("version", "rows")).alias("last"))
        held = newest.where("last.rows > 0").select("day", "last.version").collect()
        return sorted(f"{self.root}/trades/version={r.version}/day={r.day or UNTIMED}" for r in held)

    def trades(self) -> DataFrame | None:
        """The stored table, or None if it has no rows."""
        folders = self.folders()
        return self.spark.read.parquet(*folders).select(*TRADE_COLUMNS) if folders else None

    def refresh(self, current: DataFrame) -> DataFrame:
        """Make the stored table equal ``current`` and return the days that differed."""
        stored = self.trades()
        found = changed_days(current.limit(0) if stored is None else stored, current).collect()
        changes = self.spark.createDataFrame(found, CHANGES)
        if found:
            version = time.time_ns()
            days = F.broadcast(changes.select(F.col("day").alias("changed")))
            rows = current.withColumn("day", F.to_date("block_time")).join(days, F.col("day").eqNullSafe(F.col("changed")), "left_semi")
            laid_out = rows.repartitionByRange("day", "token_id", "block_number").sortWithinPartitions("day", "token_id", "block_number", "log_index")
            laid_out.write.partitionBy("day").parquet(f"{self.root}/trades/version={version}")
            changes.select("day", F.lit(version).alias("version"), "rows").coalesce(1).write.mode("append").parquet(f"{self.root}/days")
        return changes


def changed_days(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Per day on which two states of the trades differ: how many were inserted, updated
    and deleted, and how many there are now.

    Rows meet by key and are compared by a digest of all columns, so only keys, days and
    digests are shuffled. A trade that moves to another day is deleted on the old one and
    inserted on the new one.
    """
    def side(trades: DataFrame, name: str) -> DataFrame:
        row = F.sha2(F.to_json(F.struct(*TRADE_COLUMNS)), 256)
        return trades.select(*KEY, F.struct(F.to_date("block_time").alias("day"), row.alias("row")).alias(name))

    def event(day: str, inserted: Column, updated: Column, deleted: Column, rows: int) -> Column:
        counts = {"inserted": inserted, "updated": updated, "deleted": deleted, "rows": F.lit(rows)}
        return F.struct(F.col(day).alias("day"), *[c.cast("long").alias(name) for name, c in counts.items()])

    old, new, no = F.col("old").isNotNull(), F.col("new").isNotNull(), F.lit(False)
    stays = old & new & F.col("old.day").eqNullSafe(F.col("new.day"))
    events = F.array(
        F.when(new, event("new.day", ~stays, stays & (F.col("old.row") != F.col("new.row")), no, 1)),
        F.when(old & ~stays, event("old.day", no, no, ~no, 0)),
    )
    both = side(stored, "old").join(side(current, "new"), list(KEY), "full")
    each = both.select(F.explode(F.array_compact(events)).alias("e")).select("e.*")
    sums = each.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("inserted", "updated", "deleted", "rows")])
    return sums.where("inserted + updated + deleted > 0")
