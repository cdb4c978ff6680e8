"""Loads of market metadata into the ``markets`` and ``tokens`` tables.

Dimensions are written as append-only versions with a load sequence and read
as the latest version per key, so a load never overwrites a path it is
reading. Quarantined payloads go to their own table with the reason.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..operators import metadata as M
from ..session import path_exists
from ..sources import landed


class CatalogStore:
    """Versioned markets and tokens plus the listing quarantine under ``root``."""

    def __init__(self, spark, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> DataFrame | None:
        if not path_exists(self.spark, self._path(name)):
            return None
        return self.spark.read.parquet(self._path(name))

    def write_versions(self, name: str, rows: DataFrame, key: str) -> int:
        """Append ``rows`` as a new load and return how many keys are new."""
        seq = time.time_ns()
        old = self.latest(name, key)
        rows = rows.select(*[c for c in rows.columns if c != "load_seq"])
        obs = Observation(f"{name}_{seq}")
        tagged = rows.withColumn("load_seq", F.lit(seq).cast("long"))
        if old is not None:
            fresh = F.col("__old").isNull()
            tagged = tagged.join(old.select(key, F.lit(True).alias("__old")), key, "left").observe(
                obs, F.count_if(fresh).alias("inserted")
            ).drop("__old")
        else:
            tagged = tagged.observe(obs, F.count(F.lit(1)).alias("inserted"))
        tagged.write.mode("append").parquet(self._path(name))
        inserted = int(obs.get.get("inserted", 0))
        self.record("merges", {"table": name, "load_seq": seq, "inserted": inserted})
        return inserted

    def record(self, name: str, row: dict) -> None:
        """Append one row to the table ``name`` of what loads did."""
        ddl = ", ".join(f"`{c}` {'string' if isinstance(v, str) else 'long'}" for c, v in row.items())
        self.spark.createDataFrame([tuple(row.values())], ddl).coalesce(1).write.mode("append").parquet(self._path(name))

    def recorded(self, name: str) -> DataFrame:
        """What loads recorded: ``merges`` (new keys per table), ``listing_loads`` or ``backfills``."""
        return self.spark.read.parquet(self._path(name))

    def latest(self, name: str, key: str) -> DataFrame | None:
        versions = self._versions(name)
        if versions is None:
            return None
        return M.latest_by_key(versions, key, ["load_seq"]).drop("load_seq")

    def markets(self) -> DataFrame:
        """The markets table; empty before the first load."""
        got = self.latest("markets", "condition_id")
        return got if got is not None else self.spark.createDataFrame([], M.MARKETS_DDL)

    def tokens(self) -> DataFrame:
        """The tokens table; empty before the first load."""
        got = self.latest("tokens", "token_id")
        return got if got is not None else self.spark.createDataFrame([], M.TOKENS_DDL)

    def token_ids(self) -> DataFrame:
        """The ids of all known tokens, repeated if loaded repeatedly."""
        versions = self._versions("tokens")
        return self.tokens().select("token_id") if versions is None else versions.select("token_id")

    def load_seq(self, name: str) -> int:
        """Sequence of the newest load with rows in a table, or 0."""
        versions = self._versions(name)
        return 0 if versions is None else versions.agg(F.max("load_seq")).first()[0] or 0

    def last_page(self) -> int:
        """The newest listing page whose markets were merged, or -1."""
        versions = self._versions("pages")
        return -1 if versions is None else versions.agg(F.max("page_id")).first()[0]

    def record_page(self, page_id: int) -> None:
        self.record("pages", {"page_id": page_id})

    def quarantine(self, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self._path("market_quarantine"))


def metadata_report(pages: DataFrame, parsed: DataFrame, tokens: DataFrame) -> DataFrame:
    """Totals of one listing load before de-duplication: good pages, valid
    payloads, their tokens and invalid payloads."""
    env = landed.listing_envelopes(pages)
    return env.agg(
        F.count_if("ok").alias("pages"),
        parsed.where(F.col("reason").isNull()).select(F.count(F.lit(1))).scalar().alias("markets"),
        tokens.select(F.count(F.lit(1))).scalar().alias("tokens"),
        parsed.where(F.col("reason").isNotNull()).select(F.count(F.lit(1))).scalar().alias("invalid"),
    )


def market_sync(store: CatalogStore, parsed: DataFrame, pages: DataFrame, strict: bool = False) -> dict:
    """Load typed listing payloads: quarantine invalid ones, then merge the
    last valid payload per market and the last row per token. Records and returns the
    load's totals (``metadata_report``) and how many markets and tokens are new."""
    store.quarantine(M.quarantine_markets(parsed, strict=strict))
    markets = M.market_sync_markets(M.normalize_clob_markets(parsed))
    listed = M.explode_clob_tokens(parsed)
    tokens = M.upsert_tokens(listed)
    done = metadata_report(pages, parsed, listed).first().asDict() | {
        "markets_inserted": store.write_versions("markets", markets, "condition_id"),
        "tokens_inserted": store.write_versions("tokens", tokens, "token_id"),
    }
    store.record("listing_loads", done)
    return done


def merge_backfill(store: CatalogStore, requested: DataFrame, markets: DataFrame, tokens: DataFrame) -> dict:
    """Merge looked-up markets with all their tokens, and count the requested token ids
    that this resolved and those still missing."""
    asked = requested.count()
    if not asked:
        return dict.fromkeys(("markets_inserted", "tokens_inserted", "requested", "resolved", "still_missing"), 0)
    counts = {"markets_inserted": store.write_versions("markets", markets, "condition_id"), "tokens_inserted": store.write_versions("tokens", tokens, "token_id")}
    missing = requested.join(store.tokens().select("token_id"), "token_id", "left_anti").count()
    answered = {"requested": asked, "resolved": asked - missing, "still_missing": missing}
    store.record("backfills", answered)
    return counts | answered


def upsert_latest_walk(store: CatalogStore, parsed: DataFrame, pages: DataFrame) -> tuple[DataFrame, int]:
    """Merge the latest walk's markets into those that all earlier walks left.

    Returns one row per market of the latest walk with 'insert' or 'update', and
    the number of inserted ones.
    """
    latest_walk = pages.agg(F.max("run_started_at")).scalar()
    walk = lambda kept: M.market_sync_markets(M.normalize_clob_markets(parsed.join(pages.where(kept).select("page_id"), "page_id", "left_semi")))
    store.write_versions("markets", walk(F.col("run_started_at") < latest_walk), "condition_id")
    earlier, batch = store.load_seq("markets"), walk(F.col("run_started_at") == latest_walk)
    inserted = store.write_versions("markets", batch, "condition_id")
    versions = store._versions("markets").groupBy("condition_id").agg(F.min("load_seq").alias("first"), F.max("load_seq").alias("last"))
    actions = versions.where(F.col("last") > earlier).select("condition_id", F.when(F.col("first") <= earlier, "update").otherwise("insert").alias("action"))
    return actions, inserted
