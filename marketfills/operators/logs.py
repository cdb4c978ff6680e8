"""From landed event logs to typed order fills.

The steps are plain DataFrame transforms so every load (batch, incremental or
streaming micro-batch) runs the same plan:

``dedupe_by_key`` -> ``select_contracts`` -> ``classify_logs`` ->
``decoded_fills`` / ``rejected_logs`` -> ``attach_block_time``.

Decoding is a projection of built-in expressions: hex words are cut with
``substring``, amounts combined as overflow-checked decimals and token ids
re-based with long arithmetic (see ``functions.hexmath``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from ..functions.constants import (
    EXCHANGES,
    FILL_TOPIC_V1,
    FILL_TOPIC_V2,
    MIN_BODY_HEX,
    UNKNOWN_EXCHANGE,
    mode_addresses,
    mode_topics,
)
from ..functions.hexmath import is_zero_word, strip_hex, with_uint256_text, word, word_to_decimal38

# Reasons a selected log yields no fill, in the order they are checked.
REJECT_REASONS = (
    "removed",
    "too_few_topics",
    "unknown_topic",
    "short_payload",
    "bad_hex",
    "no_collateral_leg",
    "invalid_side",
    "amount_overflow",
)

#: Bits of the bitmap of repeated keys, each standing for a part of the key space.
MARKS = 1 << 27

FILL_COLUMNS = (
    "transaction_hash", "log_index", "block_number", "block_timestamp", "exchange",
    "exchange_name", "exchange_version", "order_hash", "maker", "taker", "maker_side",
    "token_id", "maker_amount_filled", "taker_amount_filled", "fee",
)


def exchange_label(address: Column) -> Column:
    """Label of the emitting contract, compared in lower case, else 'unknown'."""
    labels = F.create_map(*[F.lit(x) for a, name, _ in EXCHANGES for x in (a, name)])
    return F.coalesce(F.try_element_at(labels, F.lower(F.coalesce(address, F.lit("")))), F.lit(UNKNOWN_EXCHANGE))


def label_exchange(logs: DataFrame) -> DataFrame:
    """One row per distinct lower-cased address (NULL read as '') with its label."""
    return (
        logs.select(F.lower(F.coalesce("address", F.lit(""))).alias("address"))
        .distinct()
        .select("address", exchange_label(F.col("address")).alias("exchange_name"))
    )


def first_topic(topics: Column) -> Column:
    return F.lower(F.get(topics, 0))


def select_contracts(logs: DataFrame, mode: str = "v2") -> DataFrame:
    """Logs emitted by an exchange of ``mode`` carrying that mode's fill
    signature. Case never matters; rows without topics or address drop."""
    return logs.where(
        F.lower(F.col("address")).isin(*mode_addresses(mode)) & first_topic(F.col("topics")).isin(*mode_topics(mode))
    )


def log_key_hash(col: Column) -> Column:
    """Transaction hash as a key: NULL is read as '0x'."""
    return F.coalesce(col, F.lit("0x"))


def _latest_first() -> WindowSpec:
    return Window.partitionBy("transaction_hash", "log_index").orderBy(
        F.col("landed_at").desc_nulls_last(),
        F.coalesce(F.col("removed"), F.lit(False)).desc(),
        F.col("block_number").desc_nulls_last(),
        F.col("data").desc_nulls_last(),
        F.col("address").desc_nulls_last(),
        F.col("topics").desc_nulls_last(),
    )


def dedupe_by_key(logs: DataFrame) -> DataFrame:
    """Keep the latest landing of each ``(transaction_hash, log_index)``.

    Ties on ``landed_at`` go to a removal, then the greater block number, then
    the greater data. ``row_number() == 1`` lets Spark insert a map-side group
    limit, so repeats are trimmed before the shuffle on the key.
    """
    keyed = logs.withColumn("transaction_hash", log_key_hash(F.col("transaction_hash")))
    return keyed.withColumn("__rn", F.row_number().over(_latest_first())).where("__rn = 1").drop("__rn")


def mark(rows: DataFrame, key_hashes: DataFrame, *key: str) -> tuple[DataFrame, Column]:
    """``rows`` with what is needed to tell whether a key is among ``key_hashes``, and that test.

    The hashes are marked in a bitmap of ``MARKS`` bits at most, whatever their number. A
    key that shares its bit with one of them passes the test too. Keys are those of logs
    unless ``key`` names other columns.
    """
    place = F.pmod(F.xxhash64(*(key or ("transaction_hash", "log_index"))), F.lit(MARKS))
    places = key_hashes.select(F.pmod("key", F.lit(MARKS)).alias("place"))
    marks = places.groupBy(F.shiftright("place", 6).alias("__word")).agg(F.expr("bit_or(shiftleft(1L, CAST(place % 64 AS INT)))").alias("__bits"))
    placed = rows.withColumn("__place", place).withColumn("__word", F.shiftright("__place", 6)).join(F.broadcast(marks), "__word", "left")
    return placed, F.expr("coalesce(__bits & shiftleft(1L, CAST(__place % 64 AS INT)), 0L) <> 0")


def split_repeated(logs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Logs, or fills, whose key surely occurs once, and all others.

    Only key hashes are shuffled to find repeated keys; a few other keys may be taken for
    repeated. A table in so few pieces that they would keep half of the cores idle is spread
    by key, for the work that follows; one of many pieces stays where it is.
    """
    keys = logs.groupBy(F.xxhash64("transaction_hash", "log_index").alias("key")).count()
    placed, marked = mark(logs, keys.where("count > 1"))
    once, again = placed.where(~marked).select(logs.columns), placed.where(marked).select(logs.columns)
    if 2 * logs.rdd.getNumPartitions() <= logs.sparkSession.sparkContext.defaultParallelism:
        once = once.repartition("transaction_hash", "log_index")
    return once, again


def latest_landings(logs: DataFrame) -> DataFrame:
    """The rows of ``dedupe_by_key``, for tables of any size: whole logs are only brought
    together where their key landed repeatedly."""
    once, again = split_repeated(logs.withColumn("transaction_hash", log_key_hash(F.col("transaction_hash"))))
    return once.unionByName(dedupe_by_key(again))


def landing_spans(logs: DataFrame) -> DataFrame:
    """Every landing that was its key's latest for some time, from ``landed_at`` to
    ``until``, when the next one came (NULL for the latest of all).

    Only keys that landed repeatedly are brought together and ordered.
    """
    keyed = logs.withColumn("transaction_hash", log_key_hash(F.col("transaction_hash")))
    once, again = split_repeated(keyed)
    spans = again.withColumn("until", F.lag("landed_at").over(_latest_first())).where("until IS NULL OR until > landed_at")
    return once.withColumn("until", F.lit(None).cast(spans.schema["until"].dataType)).unionByName(spans)


def in_mode(mode: str) -> Column:
    """Whether a classified log is one that ``select_contracts`` keeps for ``mode``."""
    versions = [version for version, topic in (("v1", FILL_TOPIC_V1), ("v2", FILL_TOPIC_V2)) if topic in mode_topics(mode)]
    return F.col("exchange").isin(*mode_addresses(mode)) & F.col("exchange_version").isin(*versions)


def versions_of(logs: DataFrame, seen: DataFrame) -> DataFrame:
    """Every landing in ``logs`` of the keys that occur in ``seen``, whatever its block.

    Other logs are left out before any is shuffled. NULL hashes must read '0x' in both.
    """
    placed, marked = mark(logs, seen.select(F.xxhash64("transaction_hash", "log_index").alias("key")))
    return placed.where(marked).select(logs.columns).join(seen.select("transaction_hash", "log_index"), ["transaction_hash", "log_index"], "left_semi").select(logs.columns)


def differing(old: DataFrame, new: DataFrame, added: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Both tables without the keys whose rows are the same in them.

    Only digests of the rows are shuffled to find the others, with which a few equal ones
    may stay. Both tables need the same columns. ``added`` tells which rows matter of those
    whose key is only in ``new``.
    """
    def digests(rows: DataFrame, side: int, matters: Column) -> DataFrame:
        row = F.unhex(F.sha2(F.to_json(F.struct(*old.columns)), 256))
        return rows.select(F.xxhash64("transaction_hash", "log_index").alias("key"), row.alias("row"), F.lit(side).alias("side"), matters.alias("matters"))

    yes = F.lit(True)
    rows = digests(old, 1, yes).union(digests(new, -1, yes if added is None else added)).groupBy("key", "row")
    changed = rows.agg(F.sum("side").alias("more"), F.bool_or("matters").alias("matters")).where("more <> 0 AND matters").select("key")
    (old_rows, in_old), (new_rows, in_new) = mark(old, changed), mark(new, changed)
    return old_rows.where(in_old).select(old.columns), new_rows.where(in_new).select(old.columns)


def classify_logs(logs: DataFrame, *extra: str) -> DataFrame:
    """Decode every log and give each a ``reject_reason`` (NULL when it yields
    a fill). Checks run in ``REJECT_REASONS`` order; the first failing one wins.

    Hex is read case-insensitively with or without ``0x``; topics are counted
    after dropping NULL and empty ones. ``extra`` columns are carried along.
    """
    topics = F.filter(F.col("topics"), lambda t: t.isNotNull() & (t != ""))
    df = logs.select(
        *logs.columns,
        topics.alias("__topics"),
        strip_hex(F.col("data")).alias("__body"),
    )
    t0 = F.concat(F.lit("0x"), strip_hex(F.get(F.col("__topics"), 0)))
    version = F.when(t0 == FILL_TOPIC_V2, F.lit("v2")).when(t0 == FILL_TOPIC_V1, F.lit("v1"))
    body = F.col("__body")
    df = df.select(
        "*",
        version.alias("exchange_version"),
        word(body, 0).alias("__w0"),
        word(body, 1).alias("__w1"),
        word_to_decimal38(word(body, 2)).alias("__maker_amount"),
        word_to_decimal38(word(body, 3)).alias("__taker_amount"),
        word_to_decimal38(word(body, 4)).alias("__fee"),
        F.substring(body, 1, 5 * 64).rlike("^[0-9a-f]{320}$").alias("__hex_ok"),
    )
    v1 = F.col("exchange_version") == "v1"
    v2 = F.col("exchange_version") == "v2"
    maker_zero = is_zero_word(F.col("__w0"))
    taker_zero = is_zero_word(F.col("__w1"))
    side_one = F.col("__w0").rlike("^0{63}1$")
    min_len = F.when(v2, F.lit(MIN_BODY_HEX["v2"])).otherwise(F.lit(MIN_BODY_HEX["v1"]))
    reason = (
        F.when(F.coalesce(F.col("removed"), F.lit(False)), F.lit("removed"))
        .when(F.size("__topics") < 4, F.lit("too_few_topics"))
        .when(F.col("exchange_version").isNull(), F.lit("unknown_topic"))
        .when(F.length(body) < min_len, F.lit("short_payload"))
        .when(~F.col("__hex_ok"), F.lit("bad_hex"))
        .when(v1 & ~maker_zero & ~taker_zero, F.lit("no_collateral_leg"))
        .when(v2 & ~maker_zero & ~side_one, F.lit("invalid_side"))
        .when(
            F.col("__maker_amount").isNull() | F.col("__taker_amount").isNull() | F.col("__fee").isNull(),
            F.lit("amount_overflow"),
        )
    )
    side = F.when(v2, F.when(maker_zero, 0).otherwise(1)).otherwise(F.when(maker_zero, 0).otherwise(1))
    token_word = F.when(v2, F.col("__w1")).otherwise(F.when(maker_zero, F.col("__w1")).otherwise(F.col("__w0")))
    df = df.select(
        "*",
        reason.alias("reject_reason"),
    ).select(
        "*",
        F.when(F.col("reject_reason").isNull(), token_word).alias("__token_word"),
        F.when(F.col("reject_reason").isNull(), side).cast("tinyint").alias("maker_side"),
    )
    df = with_uint256_text(df, "__token_word", "token_id")
    tp = F.col("__topics")
    return df.select(
        F.concat(F.lit("0x"), strip_hex(F.col("transaction_hash"))).alias("transaction_hash"),
        "log_index",
        "block_number",
        F.lower(F.coalesce(F.col("address"), F.lit(""))).alias("exchange"),
        exchange_label(F.col("address")).alias("exchange_name"),
        "exchange_version",
        F.concat(F.lit("0x"), strip_hex(F.get(tp, 1))).alias("order_hash"),
        F.concat(F.lit("0x"), F.right(strip_hex(F.get(tp, 2)), F.lit(40))).alias("maker"),
        F.concat(F.lit("0x"), F.right(strip_hex(F.get(tp, 3)), F.lit(40))).alias("taker"),
        "maker_side",
        "token_id",
        F.col("__maker_amount").alias("maker_amount_filled"),
        F.col("__taker_amount").alias("taker_amount_filled"),
        F.col("__fee").alias("fee"),
        "reject_reason",
        "removed",
        "landed_at",
        *extra,
    )


def decoded_fills(classified: DataFrame) -> DataFrame:
    """Rows of ``classify_logs`` that yield a fill, without block times."""
    return classified.where(F.col("reject_reason").isNull()).select(
        *[c for c in FILL_COLUMNS if c != "block_timestamp"]
    )


def rejected_logs(classified: DataFrame, strict: bool = False) -> DataFrame:
    """Quarantine rows: key, block and the first rule broken.

    With ``strict`` the job fails as soon as a reason other than ``removed``
    is evaluated, so nothing downstream is written.
    """
    reason = F.col("reject_reason")
    if strict:
        reason = F.when(
            reason != "removed",
            F.raise_error(F.concat(F.lit("undecodable order-fill log: "), reason)),
        ).otherwise(reason)
    return classified.where(F.col("reject_reason").isNotNull()).select(
        "transaction_hash", "log_index", "block_number", "exchange", reason.alias("reject_reason")
    )


def attach_block_time(fills: DataFrame, block_times: DataFrame) -> DataFrame:
    """Add each fill's block timestamp, NULL when unknown. ``block_times`` has
    one row per block, so the left join neither drops nor repeats fills."""
    joined = fills.join(block_times.select("block_number", "block_timestamp"), "block_number", "left")
    return joined.select(*FILL_COLUMNS)


def decode_fills(logs: DataFrame, block_times: DataFrame, mode: str = "v2") -> DataFrame:
    """Typed fills of ``mode`` from landed logs: latest landing per key, kept
    by contract and signature, decoded, with block times."""
    classified = classify_logs(select_contracts(latest_landings(logs), mode))
    return attach_block_time(decoded_fills(classified), block_times)


def decode_layout(logs: DataFrame, version: str) -> DataFrame:
    """Fills of one layout from the latest landing of every key, whatever the
    emitting address (v2: explicit side; v1: side from the zero asset)."""
    topic = FILL_TOPIC_V2 if version == "v2" else FILL_TOPIC_V1
    latest = dedupe_by_key(logs).where(~F.coalesce(F.col("removed"), F.lit(False)))
    tp = F.filter(F.col("topics"), lambda t: t.isNotNull() & (t != ""))
    selected = latest.where(F.concat(F.lit("0x"), strip_hex(F.get(tp, 0))) == topic)
    return decoded_fills(classify_logs(selected))


def _sql_list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


# Expected-result SQL (DuckDB) for contract labels, selection and the latest landing.
LABEL_EXCHANGE_SQL = (
    "SELECT a AS address, CASE a "
    + " ".join(f"WHEN '{addr}' THEN '{name}'" for addr, name, _ in EXCHANGES)
    + " ELSE 'unknown' END AS exchange_name "
    + "FROM (SELECT DISTINCT lower(coalesce(address, '')) AS a FROM chain_logs)"
)

SELECT_CONTRACTS_V2_SQL = (
    "SELECT * FROM chain_logs WHERE lower(address) IN (" + _sql_list(mode_addresses("v2")) + ") "
    "AND lower(topics[1]) IN (" + _sql_list(mode_topics("v2")) + ")"
)

DEDUPE_BY_KEY_SQL = """
SELECT coalesce(transaction_hash, '0x') AS transaction_hash, log_index, block_number, address, topics, data,
       removed, landed_at
FROM chain_logs
QUALIFY row_number() OVER (
  PARTITION BY coalesce(transaction_hash, '0x'), log_index
  ORDER BY landed_at DESC, coalesce(removed, false) DESC, block_number DESC, data DESC NULLS LAST,
           address DESC NULLS LAST
) = 1
"""
