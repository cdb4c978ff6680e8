"""Explicit-schema readers for the landed tables and the first flattening steps.

Every reader takes the folder holding the landed Parquet tables, so column
pruning and filter pushdown reach the scan. JSON envelopes are unwrapped into
one payload per row but payloads stay JSON text until normalisation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.jsonvalues import trim_ws

CHAIN_LOGS = T.StructType([
    T.StructField("transaction_hash", T.StringType()),
    T.StructField("log_index", T.IntegerType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("address", T.StringType()),
    T.StructField("topics", T.ArrayType(T.StringType())),
    T.StructField("data", T.StringType()),
    T.StructField("removed", T.BooleanType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

BLOCK_HEADERS = T.StructType([
    T.StructField("number", T.LongType()),
    T.StructField("timestamp", T.StringType()),
])

CLOB_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("run_started_at", T.TimestampNTZType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("request_cursor", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

GAMMA_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("requested_ids", T.ArrayType(T.StringType())),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

LOAD_PROGRESS = T.StructType([
    T.StructField("progress_id", T.LongType()),
    T.StructField("stream", T.StringType()),
    T.StructField("next_block", T.LongType()),
    T.StructField("rows_inserted", T.LongType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "chain_logs": CHAIN_LOGS,
    "block_headers": BLOCK_HEADERS,
    "clob_pages": CLOB_PAGES,
    "gamma_responses": GAMMA_RESPONSES,
    "load_progress": LOAD_PROGRESS,
}


#: When each row of a table arrived; block headers don't say.
ARRIVED = {"chain_logs": "landed_at", "clob_pages": "fetched_at", "gamma_responses": "requested_at"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``data_dir`` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scan_logs(logs: DataFrame, from_block: int | None = None, to_block: int | None = None) -> DataFrame:
    """Landed logs with ``from_block <= block_number < to_block``, unchanged.

    The literal range is pushed into the Parquet scan as row-group filters.
    """
    out = logs
    if from_block is not None:
        out = out.where(F.col("block_number") >= F.lit(from_block))
    if to_block is not None:
        out = out.where(F.col("block_number") < F.lit(to_block))
    return out.select(*CHAIN_LOGS.fieldNames())


def scan_block_times(headers: DataFrame) -> DataFrame:
    """One row per block with a usable timestamp: decimal digits or ``0x`` hex,
    after trimming white space. Repeats collapse; differing values keep the
    largest. Hex values too wide for a long are treated as unusable."""
    ts = trim_ws(F.col("timestamp"))
    value = (
        F.when(ts.rlike("^[0-9]+$"), ts.try_cast("long"))
        .when(ts.rlike("^0x0*[0-9a-fA-F]{1,15}$"), F.conv(F.substring(ts, 3, 1 << 20), 16, 10).try_cast("long"))
    )
    return (
        headers.select(F.col("number").alias("block_number"), value.alias("block_timestamp"))
        .where(F.col("block_number").isNotNull() & F.col("block_timestamp").isNotNull())
        .groupBy("block_number")
        .agg(F.max("block_timestamp").alias("block_timestamp"))
    )


# The corrupt-record field is set when a body is not a JSON object.
_LISTING_ENVELOPE = "struct<next_cursor:string, data:array<string>, _corrupt_record:string>"
_LOOKUP_OBJECT = "struct<markets:array<string>, data:array<string>, _corrupt_record:string>"


def listing_envelopes(pages: DataFrame) -> DataFrame:
    """Listing pages with their parsed envelope: ``ok`` (status 200 and a JSON
    object body), ``next_cursor`` and the ``data`` array as JSON texts."""
    env = F.from_json("body", _LISTING_ENVELOPE)
    return pages.select(
        "page_id", "run_started_at", "page_no", "fetched_at", "status", "body", env.alias("env"),
    ).select(
        "page_id", "run_started_at", "page_no", "fetched_at", "status",
        (
            (F.col("status") == 200) & F.col("env").isNotNull() & F.col("env._corrupt_record").isNull()
        ).alias("ok"),
        F.col("env.next_cursor").alias("next_cursor"), F.col("env.data").alias("data"),
    )


def scan_listing_pages(pages: DataFrame) -> DataFrame:
    """One row per market payload of every good listing page: page_id, its
    position in ``data`` (from 0) and the payload as JSON text.

    Pages are coarse (dozens of markets each), so payloads are spread by key
    before the per-payload typing work.
    """
    env = listing_envelopes(pages).where("ok")
    return env.select("page_id", "fetched_at", F.posexplode("data").alias("position", "payload")).select(
        "page_id", F.col("position").cast("int").alias("position"), "payload", "fetched_at"
    ).repartition("page_id", "position")


def scan_lookup_responses(responses: DataFrame) -> DataFrame:
    """One row per market payload of every good lookup response. The list is
    the body if it is a JSON array, else its ``markets`` array, else its
    ``data`` array, else nothing."""
    body = F.col("body")
    is_array = body.rlike(r"^\s*\[")
    obj = F.from_json(body, _LOOKUP_OBJECT)
    items = F.when(is_array, F.from_json(body, "array<string>")).otherwise(
        F.when(obj.isNotNull() & obj["_corrupt_record"].isNull(), F.coalesce(obj["markets"], obj["data"]))
    )
    return (
        responses.where((F.col("status") == 200) & body.isNotNull())
        .select("response_id", items.alias("items"))
        .select("response_id", F.posexplode("items").alias("position", "payload"))
        .select("response_id", F.col("position").cast("int").alias("position"), "payload")
    )


# Expected-result SQL (DuckDB) for the scans above, over views named after the tables.
SCAN_LOGS_SQL = """
SELECT transaction_hash, log_index, block_number, address, topics, data, removed, landed_at
FROM chain_logs
"""

SCAN_BLOCK_TIMES_SQL = """
WITH t AS (
  SELECT number, regexp_replace(timestamp, '^\\s+|\\s+$', '', 'g') AS ts FROM block_headers
)
SELECT number AS block_number, max(v) AS block_timestamp
FROM (
  SELECT number,
         CASE WHEN regexp_matches(ts, '^[0-9]+$') THEN TRY_CAST(ts AS BIGINT)
              WHEN regexp_matches(ts, '^0x0*[0-9a-fA-F]{1,15}$') THEN TRY_CAST(ts AS BIGINT)
         END AS v
  FROM t
)
WHERE number IS NOT NULL AND v IS NOT NULL
GROUP BY number
"""
