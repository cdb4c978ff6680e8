"""Structured Streaming loads over landed files.

Every stream is a file source processed with ``foreachBatch``. Spark's checkpoint
tracks which files were read; a trigger that runs again after a stop replaces the
tables that it had written.

* ``stream_fills`` promotes confirmed blocks (below the highest landed block
  minus a buffer) into the fills table, picking up held-back, late, corrected and
  removed logs in later triggers, without duplicates.
* ``stream_fill_changes`` keeps a signed change log of decoded fills: when a
  key lands again its previous version is retracted and the new one added.
  Live aggregates (hourly volume, unmatched tokens) are sums over that log,
  so repeats, late landings and removals stay exact.
* ``stream_market_updates`` appends each batch's valid listing payloads as
  versions and reads the markets table as the last version per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.constants import BASE_UNITS, REORG_BUFFER, resolve_mode, stream_name
from ..functions.hexmath import strip_hex
from ..jobs.catalog import CatalogStore
from ..jobs.fills import FILL_SCHEMA
from ..operators import logs as L
from ..operators import metadata as M
from ..plans.recipes import hour_of
from ..sources import landed
from .landings import KEY, Landings, read, replace

#: A key as one trigger left it: a live fill, a rejected log, or neither any more.
OUTCOMES = T.StructType([*FILL_SCHEMA.fields, T.StructField("reject_reason", T.StringType()), T.StructField("live", T.BooleanType()), T.StructField("settled_on", T.DateType())])


def file_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of landed Parquet files with the table's schema."""
    reader = spark.readStream.schema(landed.SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def _outcomes(spark: SparkSession, root: str) -> DataFrame:
    """The newest outcome of every key, with the day on which it first was a fill."""
    landings = Landings(spark, root)
    last = landings.last_commit()
    rows = landings.earlier("outcomes", OUTCOMES, last.trigger + 1 if last else 0, list(range(landings.buckets)))
    key, promoted = Window.partitionBy(*KEY), F.when(F.col("live"), F.col("settled_on"))
    once, again = L.split_repeated(rows)
    again = again.withColumn("promoted_on", F.min(promoted).over(key)).withColumn("__rn", F.row_number().over(key.orderBy(F.desc("trigger")))).where("__rn = 1")
    return once.withColumn("promoted_on", promoted).unionByName(again.drop("__rn"))


def streamed_fills(spark: SparkSession, root: str, *extra: str) -> DataFrame:
    """The fills table of ``stream_fills``; ``promoted_on`` can be had as an extra column."""
    return _outcomes(spark, root).where("live").select(*FILL_SCHEMA.fieldNames(), *extra)


def streamed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine of ``stream_fills``: each log whose latest confirmed landing is no fill, once."""
    return _outcomes(spark, root).where("reject_reason is not null").select(*KEY, "block_number", "exchange", "reject_reason")


def stream_progress(spark: SparkSession, root: str) -> DataFrame:
    """One commit per trigger, with the columns of ``load_progress``."""
    return Landings(spark, root).commits().select(F.col("trigger").alias("progress_id"), "stream", "next_block", "rows_inserted", "committed_at")


def _run(query_builder, checkpoint: str, available_now: bool = True, timeout_s: float | None = None):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination(timeout_s)
    return q


def stream_fills(
    logs: DataFrame,
    block_times: DataFrame,
    root: str,
    mode: str = "v2",
    buffer: int = REORG_BUFFER,
    available_now: bool = True,
):
    """Stream landed logs into ``root``'s fills table, holding back the newest
    ``buffer`` blocks until a later trigger confirms them.

    A trigger settles the keys that landed in it and the held-back ones whose block it
    confirms. Their latest landing, over all triggers, decides whether a key is a fill,
    a rejected log, or neither any more. ``streamed_fills`` reads the newest outcome per
    key.
    """
    mode = resolve_mode(mode)
    landings = Landings(logs.sparkSession, root)

    def process(batch: DataFrame, trigger: int) -> None:
        landing = landings.take(batch, trigger, buffer)
        if landing is None:
            return
        confirmed = L.select_contracts(landing.latest.where(F.col("block_number") < landing.end), mode)
        decoded = L.classify_logs(confirmed).join(block_times.select("block_number", "block_timestamp"), "block_number", "left")
        decoded = decoded.withColumn("live", F.col("reject_reason").isNull())
        name = F.concat(F.lit("0x"), strip_hex(F.col("transaction_hash"))).alias("transaction_hash")
        gone = landing.prior.select(name, "log_index").join(confirmed.select(name, "log_index"), KEY, "left_anti").withColumn("live", F.lit(False))
        outcomes = decoded.select(*FILL_SCHEMA.fieldNames(), "reject_reason", "live").unionByName(gone, allowMissingColumns=True)
        path = f"{root}/outcomes/trigger={trigger}"
        replace(outcomes.select("*", F.lit(landing.day).alias("settled_on"), landings.bucket().alias("bucket")), path, "bucket")
        now = read(batch.sparkSession, path, OUTCOMES)
        newest = Window.partitionBy(*KEY).orderBy(F.desc("trigger"))
        before = landings.earlier("outcomes", OUTCOMES, trigger, landing.buckets).select(*KEY, "live", "trigger")
        before = L.versions_of(before, now).withColumn("__rn", F.row_number().over(newest)).where("__rn = 1 AND live")
        landings.commit(trigger, stream_name(mode), landing, now.where("live").count() - before.count())

    return _run(logs.writeStream.foreachBatch(process), f"{root}/checkpoint", available_now)


def replay_by_day(logs: DataFrame, root: str, start) -> None:
    """Let landed logs arrive again, one UTC day at a time.

    Each day's logs are written below ``root/landing`` and ``start(stream)`` then runs a
    stream over that folder, which so takes one day per trigger.
    """
    day = F.to_date("landed_at")
    for (today,) in logs.select(day.alias("day")).distinct().orderBy("day").collect():
        begin = F.lit(today).cast("timestamp_ntz")
        arrived = logs.where((F.col("landed_at") >= begin) & (F.col("landed_at") < begin + F.expr("INTERVAL 1 DAY")))
        arrived.write.mode("append").parquet(f"{root}/landing")
        start(file_stream(logs.sparkSession, f"{root}/landing", "chain_logs"))


def _signed_contributions(fills: DataFrame, sign: int) -> DataFrame:
    buy = F.col("maker_side") == 0
    shares = F.when(buy, F.col("taker_amount_filled")).otherwise(F.col("maker_amount_filled"))
    cash = F.when(buy, F.col("maker_amount_filled")).otherwise(F.col("taker_amount_filled"))
    return fills.select(
        "token_id", "block_number", "block_timestamp",
        F.lit(sign).cast("long").alias("n"),
        (F.lit(sign) * shares).cast("decimal(38,0)").alias("share_units"),
        (F.lit(sign) * cash).cast("decimal(38,0)").alias("cash_units"),
    )


def stream_fill_changes(logs: DataFrame, block_times: DataFrame, root: str, mode: str = "all", available_now: bool = True):
    """Keep ``root/changes``: per trigger, the decoded fills of the keys it
    touched, the previous version retracted (n = -1) and the current one
    added (n = +1), summed per (token, block)."""
    mode = resolve_mode(mode)

    def decode(latest: DataFrame) -> DataFrame:
        return L.attach_block_time(L.decoded_fills(L.classify_logs(L.select_contracts(latest, mode))), block_times)

    landings = Landings(logs.sparkSession, root)

    def process(batch: DataFrame, trigger: int) -> None:
        landing = landings.take(batch, trigger)
        if landing is None:
            return
        delta = (
            _signed_contributions(decode(landing.prior), -1).unionByName(_signed_contributions(decode(landing.latest), 1))
            .groupBy("token_id", "block_number", "block_timestamp")
            .agg(F.sum("n").alias("n"), F.sum("share_units").alias("share_units"), F.sum("cash_units").alias("cash_units"))
            .where((F.col("n") != 0) | (F.col("share_units") != 0) | (F.col("cash_units") != 0))
        )
        replace(delta, f"{root}/changes/trigger={trigger}")
        landings.commit(trigger, stream_name(mode), landing, 0)

    return _run(logs.writeStream.foreachBatch(process), f"{root}/checkpoint", available_now)


def _changes(spark: SparkSession, root: str) -> DataFrame:
    schema = "token_id string, block_number long, block_timestamp long, n long, share_units decimal(38,0), cash_units decimal(38,0), trigger long"
    return read(spark, f"{root}/changes", schema)


def hourly_volume_view(spark: SparkSession, root: str) -> DataFrame:
    """Current hourly fills and volumes per token from the change log."""
    return (
        _changes(spark, root)
        .where(F.col("block_timestamp").isNotNull())
        .groupBy("token_id", hour_of(F.timestamp_seconds("block_timestamp")).alias("bucket"))
        .agg(F.sum("n").alias("fills"), F.sum("share_units").alias("s"), F.sum("cash_units").alias("c"))
        .where(F.col("fills") > 0)
        .select(
            "token_id", "bucket", F.col("fills").cast("long").alias("fills"),
            (F.col("s").cast("double") / BASE_UNITS).alias("volume_shares"),
            (F.col("c").cast("double") / BASE_UNITS).alias("volume_usd"),
        )
    )


def unmatched_tokens_view(spark: SparkSession, root: str, tokens: DataFrame) -> DataFrame:
    """Current fills and first block of traded tokens absent from ``tokens``."""
    per_block = (
        _changes(spark, root).groupBy("token_id", "block_number").agg(F.sum("n").alias("n")).where(F.col("n") > 0)
    )
    return (
        per_block.join(tokens.select("token_id"), "token_id", "left_anti")
        .groupBy("token_id")
        .agg(F.sum("n").cast("long").alias("fills"), F.min("block_number").alias("first_block"))
    )


def stream_market_updates(pages: DataFrame, root: str, available_now: bool = True):
    """Apply landed listing pages as a stream: quarantine invalid payloads,
    append valid market and token rows as versions keyed by (page_id,
    position), and read tables as the last version per key."""
    store = CatalogStore(pages.sparkSession, f"{root}/catalog")

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = M.parse_listing_payloads(landed.scan_listing_pages(batch))
        parsed = parsed.checkpoint(eager=True)
        M.quarantine_markets(parsed).write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
        M.normalize_clob_markets(parsed).withColumn("updated_at", M.write_time()).write.mode("overwrite").parquet(
            f"{root}/market_versions/batch={batch_id}"
        )
        M.explode_clob_tokens(parsed).withColumn("updated_at", M.write_time()).write.mode("overwrite").parquet(
            f"{root}/token_versions/batch={batch_id}"
        )

    builder = pages.writeStream.foreachBatch(process)
    return _run(builder, f"{root}/checkpoint", available_now), store


def streamed_markets(spark: SparkSession, root: str) -> DataFrame:
    versions = spark.read.parquet(f"{root}/market_versions")
    return M.latest_by_key(versions, "condition_id", ["page_id", "position"]).select(*M.MARKET_COLUMNS, "updated_at")


def streamed_tokens(spark: SparkSession, root: str) -> DataFrame:
    versions = spark.read.parquet(f"{root}/token_versions")
    return M.latest_by_key(versions, "token_id", ["page_id", "position", "outcome_index"]).select(*M.TOKEN_COLUMNS, "updated_at")
