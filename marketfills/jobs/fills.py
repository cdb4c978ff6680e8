"""Incremental, duplicate-free loads of decoded fills into Parquet.

The store is append-only Parquet under one root folder:

* ``order_fills`` -- fills, partitioned by ``block_bucket`` (block number
  div ``BUCKET_BLOCKS``) and tagged with the load that wrote them;
* ``repairs`` -- fills that changed or vanished after they were stored;
* ``quarantine`` -- rejected logs with their reason;
* ``load_progress`` -- one commit row per load (stream, next block, rows).

Parquet has no transactions, so a load appends fills first and its progress
row second. A load that stops in between is simply run again: it starts at the
same block and so carries the same load id, the anti join against all stored keys
makes it insert nothing twice, its quarantine replaces the earlier one, and its
row count is what the table holds under its id.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.constants import REORG_BUFFER, resolve_mode, stream_name
from ..operators import logs as L
from ..session import path_exists
from ..sources.landed import LOAD_PROGRESS

BUCKET_BLOCKS = 100_000
KEY = ["transaction_hash", "log_index"]

FILL_SCHEMA = T.StructType([
    T.StructField("transaction_hash", T.StringType()),
    T.StructField("log_index", T.IntegerType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("block_timestamp", T.LongType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("exchange_name", T.StringType()),
    T.StructField("exchange_version", T.StringType()),
    T.StructField("order_hash", T.StringType()),
    T.StructField("maker", T.StringType()),
    T.StructField("taker", T.StringType()),
    T.StructField("maker_side", T.ByteType()),
    T.StructField("token_id", T.StringType()),
    T.StructField("maker_amount_filled", T.DecimalType(38, 0)),
    T.StructField("taker_amount_filled", T.DecimalType(38, 0)),
    T.StructField("fee", T.DecimalType(38, 0)),
])
STORED_FILL_SCHEMA = T.StructType(
    FILL_SCHEMA.fields + [T.StructField("load_id", T.StringType()), T.StructField("block_bucket", T.LongType())]
)
REPAIR_SCHEMA = T.StructType(FILL_SCHEMA.fields + [T.StructField("action", T.StringType()), T.StructField("run", T.LongType())])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("transaction_hash", T.StringType()),
    T.StructField("log_index", T.IntegerType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("reject_reason", T.StringType()),
    T.StructField("load_id", T.StringType()),
])


class FillStore:
    """Fills, quarantine and progress tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, seed_progress: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_progress = seed_progress

    @property
    def fills_path(self) -> str:
        return f"{self.root}/order_fills"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def progress_path(self) -> str:
        return f"{self.root}/load_progress"

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def stored_fills(self) -> DataFrame:
        """All stored fills with the bookkeeping columns."""
        return self._read(self.fills_path, STORED_FILL_SCHEMA)

    def fills(self) -> DataFrame:
        """Stored fills in the table's public columns, as the last repair of each left it."""
        stored, path = self.stored_fills().select(*FILL_SCHEMA.fieldNames()), f"{self.root}/repairs"
        if not path_exists(self.spark, path):
            return stored
        newest = Window.partitionBy(*KEY).orderBy(F.desc("run"))
        repairs = self._read(path, REPAIR_SCHEMA).withColumn("__rn", F.row_number().over(newest)).where("__rn = 1")
        kept = stored.join(repairs.select(*KEY), KEY, "left_anti")
        return kept.unionByName(repairs.where("action <> 'delete'").select(*FILL_SCHEMA.fieldNames()))

    def repair(self, current: DataFrame, limit: int) -> DataFrame:
        """Bring the stored fills in line with ``current``, today's decoding of all logs.

        Fills no longer in it are deleted and changed ones updated, wherever their
        block now lies; missing ones are inserted if their block is below ``limit``.
        Repairs are written beside the stored fills, which stay as they are, and
        returned with their ``action``; a second call finds none. Whole fills are only
        brought together where the two differ.
        """
        columns = FILL_SCHEMA.fieldNames()
        sides = L.differing(self.fills(), current.select(*columns), F.col("block_number") < limit)
        old, new = (df.select(*KEY, F.struct(*columns).alias(name)) for df, name in zip(sides, ("old", "new")))
        action = (
            F.when(F.col("new").isNull(), "delete")
            .when(F.col("old").isNull(), F.when(F.col("new.block_number") < limit, "insert"))
            .when(~F.col("old").eqNullSafe(F.col("new")), "update")
        )
        run = time.time_ns()
        found = old.join(new, KEY, "full").withColumn("action", action).where("action is not null")
        rows = found.select(F.coalesce("new", "old").alias("fill"), "action").select("fill.*", "action", F.lit(run).cast("long").alias("run"))
        rows.write.mode("append").parquet(f"{self.root}/repairs")
        return self._read(f"{self.root}/repairs", REPAIR_SCHEMA).where(F.col("run") == run).select(*KEY, "action", *[c for c in columns if c not in KEY])

    def last_repair(self) -> int:
        """When fills were last repaired, in nanoseconds, or 0."""
        path = f"{self.root}/repairs"
        return self._read(path, REPAIR_SCHEMA).agg(F.max("run")).first()[0] or 0 if path_exists(self.spark, path) else 0

    def load_ids(self) -> list[str]:
        """The loads that stored fills, one id each."""
        return sorted(r.load_id for r in self.stored_fills().select("load_id").distinct().collect())

    def quarantine(self) -> DataFrame:
        return self._read(self.quarantine_path, QUARANTINE_SCHEMA)

    def progress(self) -> DataFrame:
        """Commit log: the seed commits (earlier loads) plus this store's own."""
        own = self._read(self.progress_path, LOAD_PROGRESS)
        return own if self.seed_progress is None else self.seed_progress.select(*LOAD_PROGRESS.fieldNames()).unionByName(own)

    def unseen(self, batch: DataFrame) -> DataFrame:
        """Fills of ``batch`` whose key is not stored yet, one per key, for a batch of mostly
        new ones: of all others only key hashes are shuffled."""
        stored, key = self.stored_fills().select(*KEY), F.xxhash64(*KEY).alias("key")
        again = batch.select(key).union(stored.select(key)).groupBy("key").count().where("count > 1").select("key").checkpoint()
        (placed, marked), (held, in_held) = L.mark(batch, again), L.mark(stored, again)
        repeated = placed.where(marked).select(batch.columns).dropDuplicates(KEY)
        return placed.where(~marked).select(batch.columns).unionByName(repeated.join(held.where(in_held).select(*KEY), KEY, "left_anti").select(batch.columns))

    def append_new(self, batch: DataFrame, load_id: str) -> int:
        """Append fills whose key is not stored yet and return how many.

        A key repeated in the batch is inserted once. Stored keys count wherever
        their block lies, since a reorganised log can land again in another one;
        only the two key columns of the stored fills are read.
        """
        keyed = batch.select(*FILL_SCHEMA.fieldNames())
        one_per_key = keyed.dropDuplicates(["transaction_hash", "log_index"])
        stored = self.stored_fills()
        new = one_per_key.join(stored.select("transaction_hash", "log_index"), ["transaction_hash", "log_index"], "left_anti")
        return self.append_unseen(new, load_id)

    def append_unseen(self, new: DataFrame, load_id: str) -> int:
        """Append fills that are known not to be stored yet and return how many."""
        obs = Observation(f"append_{load_id}")
        rows = new.select(
            *FILL_SCHEMA.fieldNames(),
            F.lit(load_id).alias("load_id"),
            F.floor(F.col("block_number") / BUCKET_BLOCKS).cast("long").alias("block_bucket"),
        ).observe(obs, F.count(F.lit(1)).alias("rows"))
        rows.write.mode("append").partitionBy("block_bucket").parquet(self.fills_path)
        return int(obs.get.get("rows", 0))

    def loaded(self, load_id: str) -> DataFrame:
        """Fills written by one load."""
        return self.stored_fills().where(F.col("load_id") == load_id).select(*FILL_SCHEMA.fieldNames())

    def quarantine_rows(self, rejected: DataFrame, load_id: str) -> None:
        """Write a load's rejected logs, replacing those of an earlier attempt."""
        rows = rejected.select(*[c for c in QUARANTINE_SCHEMA.fieldNames() if c != "load_id"])
        rows.write.mode("overwrite").parquet(f"{self.quarantine_path}/load_id={load_id}")

    def record_progress(self, stream: str, next_block: int, rows: int) -> None:
        """Append one commit row for ``stream``."""
        row = self.spark.createDataFrame(
            [(uuid.uuid4().int >> 65, stream, int(next_block), int(rows))],
            "progress_id long, stream string, next_block long, rows_inserted long",
        ).withColumn("committed_at", F.current_timestamp().cast("timestamp_ntz"))
        row.select(*LOAD_PROGRESS.fieldNames()).coalesce(1).write.mode("append").parquet(self.progress_path)


def ingest_progress(progress: DataFrame) -> DataFrame:
    """Cursor and cumulative rows per stream from a commit log.

    A commit logged twice (same stream, next block, rows and time under two
    ids) counts once; the latest commit by time, then id, gives the cursor.
    """
    distinct = progress.groupBy("stream", "next_block", "rows_inserted", "committed_at").agg(F.max("progress_id").alias("progress_id"))
    order = F.struct("committed_at", "progress_id")
    return distinct.groupBy("stream").agg(
        F.max_by("next_block", order).alias("last_block"),
        F.sum("rows_inserted").cast("long").alias("rows_seen"),
        F.max_by("committed_at", order).alias("updated_at"),
    )


def first_fill_block(logs: DataFrame, mode: str = "v2", start: int = 0) -> int:
    """Least block >= ``start`` holding a log of the mode's exchanges and fill
    signature, decodable or not. Raises when there is none."""
    row = (
        L.select_contracts(logs.where(F.col("block_number") >= F.lit(start)), mode)
        .agg(F.min("block_number").alias("b"))
        .first()
    )
    if row is None or row["b"] is None:
        raise LookupError(f"no {resolve_mode(mode)} order-fill log at or after block {start}")
    return int(row["b"])


@dataclass
class LoadRange:
    stream: str
    start_block: int
    end_block: int

    @property
    def empty(self) -> bool:
        return self.end_block <= self.start_block

    @property
    def load_id(self) -> str:
        """The same for a load that runs again after a stop."""
        return f"{self.stream.replace(':', '-')}-{self.start_block}"


def confirmed_range(
    logs: DataFrame,
    progress: DataFrame,
    mode: str = "v2",
    from_block: int = 0,
    to_block: int | None = None,
    max_blocks: int | None = None,
    buffer: int = REORG_BUFFER,
) -> LoadRange:
    """The block range a load may read, ``[start, end)``.

    Start: the stream's cursor (latest commit), else a positive
    ``from_block``, else the first fill block. End: ``to_block`` if given
    (ignoring the buffer), else the highest landed block minus ``buffer``;
    then at most ``start + max_blocks``. Only these two bounds reach the
    driver.
    """
    stream = stream_name(mode)
    cursor = ingest_progress(progress.where(F.col("stream") == stream)).select("last_block").first()
    if cursor is not None and cursor[0] is not None:
        start = int(cursor[0])
    elif from_block and from_block > 0:
        start = int(from_block)
    else:
        start = first_fill_block(logs, mode)
    if to_block is not None:
        end = int(to_block)
    else:
        head = logs.agg(F.max("block_number")).first()[0]
        end = (int(head) - buffer) if head is not None else start
    if max_blocks is not None:
        end = min(end, start + int(max_blocks))
    return LoadRange(stream, start, end)


def range_frame(spark: SparkSession, r: LoadRange) -> DataFrame:
    return spark.createDataFrame([(r.stream, r.start_block, r.end_block)], "stream string, start_block long, end_block long")


def chain_sync(
    store: FillStore,
    logs: DataFrame,
    block_times: DataFrame,
    mode: str = "v2",
    from_block: int = 0,
    to_block: int | None = None,
    max_blocks: int | None = None,
    buffer: int = REORG_BUFFER,
    strict: bool = False,
) -> dict:
    """Load the fills of ``[cursor, end)`` and advance the stream's cursor.

    Steps: resolve the range; take the latest landing, whatever its block, of
    every key; keep those whose latest block lies in the range; select
    the mode's contracts; quarantine rejects (failing first in strict mode); append
    unseen keys; record the next block and rows. Returns the range, counts and the
    load id, which a load that runs again after a stop shares with the first try.
    """
    mode = resolve_mode(mode)
    r = confirmed_range(logs, store.progress(), mode, from_block, to_block, max_blocks, buffer)
    out = {"stream": r.stream, "start_block": r.start_block, "end_block": r.end_block, "load_id": r.load_id,
           "inserted": 0, "last_block": r.start_block if r.empty else r.end_block}
    if r.empty:
        return out
    in_range = F.col("block_number").between(r.start_block, r.end_block - 1)
    # Decode once: the quarantine and the fills both read the checkpointed rows.
    latest = L.latest_landings(logs).where(in_range)
    classified = L.classify_logs(L.select_contracts(latest, mode)).checkpoint(eager=True)
    out["inserted"] = load_range(store, r, classified, block_times, strict)
    return out


def load_range(store: FillStore, r: LoadRange, classified: DataFrame, block_times: DataFrame, strict: bool = False, mostly_new: bool = False) -> int:
    """Quarantine, append and record the classified logs of one range; returns the fills
    inserted. With ``mostly_new``, whole fills are not brought together by key."""
    store.quarantine_rows(L.rejected_logs(classified, strict=strict), r.load_id)
    decoded = L.decoded_fills(classified)
    if mostly_new:
        store.append_unseen(L.attach_block_time(store.unseen(decoded), block_times), r.load_id)
    else:
        store.append_new(L.attach_block_time(decoded, block_times), r.load_id)
    inserted = store.loaded(r.load_id).count()
    store.record_progress(r.stream, r.end_block, inserted)
    return inserted


class _StoppedStore(FillStore):
    """A store whose loads stop after their fills are written, before the cursor moves."""

    def record_progress(self, stream: str, next_block: int, rows: int) -> None:
        raise InterruptedError(stream)


def replay_report(store: FillStore, logs: DataFrame, block_times: DataFrame, modes: tuple[str, ...] = ("v2", "v1", "all")) -> DataFrame:
    """Stop each mode's load before its cursor is recorded, run it again, and
    report per stream the fills it brought in, its cursor and its row count."""
    stopped, rows = _StoppedStore(store.spark, store.root, store.seed_progress), []
    for mode in modes:
        try:
            chain_sync(stopped, logs, block_times, mode)
        except InterruptedError:
            pass
        done = chain_sync(store, logs, block_times, mode)
        seen = ingest_progress(store.progress().where(F.col("stream") == done["stream"])).select("rows_seen").first()
        rows.append((done["stream"], done["inserted"], done["last_block"], seen[0] if seen else 0))
    return store.spark.createDataFrame(rows, "stream string, fills long, last_block long, rows_seen long")


def ingest_report(logs: DataFrame, r: LoadRange, inserted: int, mode: str = "v2") -> DataFrame:
    """Totals of one load: inserted fills, decodable landed rows (repeats
    counted), other selected rows, and the block reached."""
    spark = logs.sparkSession
    if r.empty:
        return spark.createDataFrame([(0, 0, 0, r.start_block)], "inserted long, decoded long, skipped long, last_block long")
    window = L.select_contracts(logs.where(F.col("block_number").between(r.start_block, r.end_block - 1)), mode)
    counts = L.classify_logs(window).agg(
        F.count_if(F.col("reject_reason").isNull()).alias("decoded"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("skipped"),
    )
    return counts.select(
        F.lit(inserted).cast("long").alias("inserted"), "decoded", "skipped", F.lit(r.end_block).cast("long").alias("last_block")
    )


# Expected-result SQL (DuckDB) for the cursors and the first fill block.
INGEST_PROGRESS_SQL = """
WITH d AS (
  SELECT stream, next_block, rows_inserted, committed_at, max(progress_id) AS progress_id FROM load_progress GROUP BY ALL
)
SELECT stream,
       first(next_block ORDER BY committed_at DESC, progress_id DESC) AS last_block,
       CAST(sum(rows_inserted) AS BIGINT) AS rows_seen,
       max(committed_at) AS updated_at
FROM d GROUP BY stream
"""


def _first_fill_block_sql(mode: str) -> str:
    from ..functions.constants import mode_addresses, mode_topics

    addrs = ", ".join(f"'{a}'" for a in mode_addresses(mode))
    tops = ", ".join(f"'{t}'" for t in mode_topics(mode))
    return (
        f"SELECT min(block_number) AS block_number FROM chain_logs "
        f"WHERE lower(address) IN ({addrs}) AND lower(topics[1]) IN ({tops})"
    )


FIRST_FILL_BLOCK_SQL = _first_fill_block_sql("v2")
