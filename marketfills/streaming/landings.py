"""What every log key last landed as, kept trigger by trigger.

A stream over landed logs must know the earlier landings of the keys that a trigger
brings, and which keys still wait for their block to be confirmed. Below ``root``:

* ``raw/trigger=N`` -- every log as it landed;
* ``latest/trigger=N/bucket=B`` -- the latest landing so far of the keys that trigger
  N touched, in buckets by key hash, so that a later trigger reads only the buckets
  of its own keys;
* ``waiting/trigger=N`` -- all keys whose latest block is not confirmed after it;
* ``commits/trigger=N`` -- one row, written last.

A trigger reads only what triggers before it committed and replaces its own folders.
Stopped anywhere and run again, it writes the same tables as if it had never stopped.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.hexmath import strip_hex
from ..operators import logs as L
from ..session import checkpoint_root, path_exists
from ..sources.landed import CHAIN_LOGS

KEY = ["transaction_hash", "log_index"]
COMMITS = "stream string, head long, next_block long, rows_inserted long, day date, committed_at timestamp_ntz, trigger long"
WAITING = "transaction_hash string, log_index int, block_number long, bucket int, trigger long"


def replace(rows: DataFrame, path: str, *partitions: str) -> None:
    """Write a trigger's table, replacing what an earlier attempt left there.

    Every task writes its own rows of each partition, so none is shuffled for it."""
    rows.write.mode("overwrite").partitionBy(*partitions).parquet(path)


def read(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The table at ``path``, empty before its first rows."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


@dataclass
class Landing:
    """One trigger: the latest landings of all keys it touched, those before it, and
    the first block that is not confirmed."""

    latest: DataFrame
    prior: DataFrame
    buckets: list[int]
    head: int
    end: int
    day: date


class Landings:
    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark, self.root, self.buckets = spark, root, buckets

    def bucket(self) -> Column:
        """The part of the key space that a log or its fill belongs to."""
        return F.pmod(F.xxhash64(strip_hex(L.log_key_hash(F.col("transaction_hash"))), "log_index"), F.lit(self.buckets)).cast("int")

    def commits(self) -> DataFrame:
        return read(self.spark, f"{self.root}/commits", COMMITS)

    def last_commit(self, before: int | None = None) -> Row | None:
        """The newest commit, or the newest before trigger ``before``."""
        commits = self.commits()
        return (commits if before is None else commits.where(F.col("trigger") < before)).orderBy(F.desc("trigger")).first()

    def earlier(self, name: str, schema: T.StructType, trigger: int, buckets: list[int]) -> DataFrame:
        """Rows of a bucketed table that triggers before ``trigger`` wrote."""
        kept = T.StructType([*schema.fields, T.StructField("trigger", T.LongType()), T.StructField("bucket", T.IntegerType())])
        return read(self.spark, f"{self.root}/{name}", kept).where((F.col("trigger") < trigger) & F.col("bucket").isin(buckets))

    def take(self, batch: DataFrame, trigger: int, buffer: int = 0) -> Landing | None:
        """Land a batch and settle the keys it touches: its own, and those waiting for a
        block that it confirms. None for a batch without rows."""
        columns = CHAIN_LOGS.fieldNames()
        replace(batch.select(*columns), f"{self.root}/raw/trigger={trigger}")
        raw = self.spark.read.schema(CHAIN_LOGS).parquet(f"{self.root}/raw/trigger={trigger}")
        head, landed = raw.agg(F.max("block_number"), F.max("landed_at")).first()
        if head is None:
            return None
        before = self.last_commit(trigger)
        head = max(head, before.head) if before else head
        end = head - buffer
        keyed = raw.withColumn("transaction_hash", L.log_key_hash(F.col("transaction_hash"))).withColumn("bucket", self.bucket())
        waiting = read(self.spark, f"{self.root}/waiting", WAITING).where(F.col("trigger") == (before.trigger if before else -1))
        touched = keyed.select(*KEY, "bucket").union(waiting.where(F.col("block_number") < end).select(*KEY, "bucket"))
        buckets = [r.bucket for r in touched.select("bucket").distinct().collect()] if before else []
        prior = L.versions_of(self.earlier("latest", CHAIN_LOGS, trigger, buckets).select(*columns), touched)
        if before:
            checkpoint_root(self.spark)
            prior = prior.checkpoint()
        path = f"{self.root}/latest/trigger={trigger}"
        replace(L.latest_landings(keyed.select(*columns).union(prior) if before else raw).withColumn("bucket", self.bucket()), path, "bucket")
        latest = self.spark.read.schema(T.StructType([*CHAIN_LOGS.fields, T.StructField("bucket", T.IntegerType())])).parquet(path)
        still = waiting.where(F.col("block_number") >= end).join(keyed.select(*KEY), KEY, "left_anti").drop("trigger")
        replace(still.unionByName(latest.where(F.col("block_number") >= end).select(*still.columns)), f"{self.root}/waiting/trigger={trigger}")
        return Landing(latest, L.dedupe_by_key(prior), buckets, head, end, landed.date())

    def commit(self, trigger: int, stream: str, landing: Landing, rows: int) -> None:
        row = self.spark.createDataFrame([(stream, landing.head, landing.end, rows, landing.day)], "stream string, head long, next_block long, rows_inserted long, day date")
        replace(row.withColumn("committed_at", F.current_timestamp().cast("timestamp_ntz")), f"{self.root}/commits/trigger={trigger}")
