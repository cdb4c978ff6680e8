"""The stored trades table of a ledger that grows refresh by refresh."""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..operators import trades as T
from ..operators.logs import mark
from ..session import path_exists
from .catalog import CatalogStore
from .fills import FillStore

REFRESHES = "version long, whole_since long, catalog_seq long, loads array<string>, written long, rows long, unmatched long"


class GrowingTrades:
    """Trades under ``root``, made equal to the stored fills and catalog by each refresh.

    A refresh writes the trades of new fills, and once more those whose token or market
    changed; other files stay as they are. The tables are:

    * ``rows`` -- trades by refresh and UTC day;
    * ``changed`` -- tokens whose trades a refresh wrote once more: earlier ones are outdated;
    * ``listed`` -- what trades show of every known token and its market;
    * ``refreshes`` -- one row per finished refresh. One that stops half-way changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def refreshes(self) -> list[Row]:
        """The refreshes whose rows still count, in order."""
        path = f"{self.root}/refreshes"
        if not path_exists(self.spark, path):
            return []
        done = self.spark.read.schema(REFRESHES).parquet(path).orderBy("version").collect()
        return [r for r in done if r.version >= done[-1].whole_since]

    def _read(self, name: str, done: list[Row]) -> DataFrame | None:
        """Table ``name`` as the refreshes ``done`` wrote it, with their ``version``."""
        paths = [(r.version, f"{self.root}/{name}/version={r.version}") for r in done if r.written or name != "rows"]
        found = [self.spark.read.parquet(path).withColumn("version", F.lit(v)) for v, path in paths if path_exists(self.spark, path)]
        return reduce(DataFrame.unionByName, found) if found else None

    def trades(self) -> DataFrame | None:
        """The stored table, or None before the first refresh with fills."""
        done = self.refreshes()
        rows, changed = self._read("rows", done), self._read("changed", done)
        if rows is not None and changed is not None:
            since = changed.groupBy("token_id").agg(F.max("version").alias("since"))
            rows = rows.join(since, "token_id", "left").where("since IS NULL OR version >= since")
        return None if rows is None else rows.select(*T.TRADE_COLUMNS)

    def unmatched_token_ids(self, store: FillStore, catalog: CatalogStore) -> DataFrame:
        """Tokens of the stored fills that the catalog lacks: only new fills and trades
        without a known token can hold one."""
        done = self.refreshes()
        traded = store.fills() if self._repaired(store, done) else store.stored_fills().where(~F.col("load_id").isin(self._loads(done)))
        traded, rows = traded.select("token_id"), self._read("rows", done)
        if rows is not None:
            traded = traded.union(rows.where("unmatched_market").select("token_id"))
        return traded.distinct().join(catalog.token_ids(), "token_id", "left_anti")

    @staticmethod
    def _loads(done: list[Row]) -> list[str]:
        return [load for r in done for load in r.loads]

    @staticmethod
    def _repaired(store: FillStore, done: list[Row]) -> bool:
        return store.last_repair() > (done[-1].version if done else 0)

    def refresh(self, store: FillStore, catalog: CatalogStore) -> dict:
        """Bring the table up to date; returns its number of rows and of unmatched ones."""
        done, version = self.refreshes(), time.time_ns()
        if self._repaired(store, done):
            done, fills = [], store.fills()
            loads = store.load_ids()
        else:
            loads = sorted(set(store.load_ids()) - set(self._loads(done)))
            fills = store.stored_fills().where(F.col("load_id").isin(loads))
        last, seq = done[-1] if done else None, max(catalog.load_seq("markets"), catalog.load_seq("tokens"))
        if last is None or last.catalog_seq < seq:
            T.listed_tokens(catalog.tokens(), catalog.markets()).write.parquet(f"{self.root}/listed/version={version}")
        listings = [r.version for r in done if path_exists(self.spark, f"{self.root}/listed/version={r.version}")]
        newest = version if last is None or last.catalog_seq < seq else listings[-1]
        listed = self.spark.read.parquet(f"{self.root}/listed/version={newest}")
        counts = {"rows": last.rows if last else 0, "unmatched": last.unmatched if last else 0}
        written = 0

        parts = [T.trade_economics(fills).withColumn("was_unmatched", F.lit(None).cast("boolean"))] if loads else []
        if counts["rows"] and newest == version:
            changed = _changed_tokens(self.spark.read.parquet(f"{self.root}/listed/version={listings[-1]}"), listed)
            changed.write.parquet(f"{self.root}/changed/version={version}")
            changed = self.spark.read.parquet(f"{self.root}/changed/version={version}")
            placed, marked = mark(self.trades(), changed.select(F.xxhash64("token_id").alias("key")), "token_id")
            outdated = placed.where(marked).join(changed, "token_id", "left_semi")
            parts.append(outdated.withColumnRenamed("unmatched_market", "was_unmatched").drop(*T.LISTED_COLUMNS))
        if parts:
            columns = [c for c in T.TRADE_COLUMNS if c not in (*T.LISTED_COLUMNS, "unmatched_market")]
            priced = reduce(DataFrame.unionByName, [p.select(*columns, "was_unmatched") for p in parts])
            rows = T.with_listing(priced, listed, "was_unmatched").withColumn("day", F.to_date("block_time"))
            path = f"{self.root}/rows/version={version}"
            rows.sortWithinPartitions("day", "token_id", "block_number", "log_index").write.partitionBy("day").parquet(path)
            got = self.spark.read.schema(rows.schema).parquet(path).agg(
                F.count_if(F.col("was_unmatched").isNull()), F.count_if("unmatched_market") - F.count_if("was_unmatched"), F.count(F.lit(1))).first()
            written = got[2]
            counts = {"rows": counts["rows"] + got[0], "unmatched": counts["unmatched"] + got[1]}
        row = (version, last.whole_since if last else version, seq, loads, written, counts["rows"], counts["unmatched"])
        self.spark.createDataFrame([row], REFRESHES).coalesce(1).write.mode("append").parquet(f"{self.root}/refreshes")
        return counts


def _changed_tokens(old: DataFrame, new: DataFrame) -> DataFrame:
    """Tokens that are new or of which trades now show something else."""
    def shown(listed: DataFrame, name: str) -> DataFrame:
        return listed.select("token_id", F.unhex(F.sha2(F.to_json(F.struct(*T.LISTED_COLUMNS)), 256)).alias(name))

    return shown(new, "now").join(shown(old, "before"), "token_id", "left").where("before IS NULL OR now <> before").select("token_id")
