"""Wiring from the landed tables to every derived DataFrame.

A ``Ledger`` is bound to one folder of landed tables. Its properties are lazy
DataFrames; nothing runs until an action. Jobs and reports take what they need
from it, so all of them share one definition of fills, catalog and trades.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import logs as L
from .operators import metadata as M
from .operators import trades as T
from .session import fresh_folder
from .sources import landed


class Ledger:
    """Derived tables of one landed data set.

    With ``materialize`` (the default) the decoded logs, the typed payloads
    and the catalog are written once as Parquet tables in a fresh folder of
    the shared ``spark.checkpoint.dir`` the first time they are used.
    Everything downstream then plans against a short lineage, reads only the
    columns and row groups it needs, and a lost executor recomputes from
    those tables rather than from the landed JSON and logs.

    ``before`` shows the ledger as it was then: rows that arrived later are left out.
    """

    def __init__(self, spark: SparkSession, data_dir: str, materialize: bool = True, before: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.materialize = materialize
        self.before = before
        self._fills: dict[str, DataFrame] = {}
        self._root: str | None = None

    def _cut(self, df: DataFrame, name: str) -> DataFrame:
        if not self.materialize:
            return df
        if self._root is None:
            self._root = fresh_folder(self.spark, "ledger")
        path = f"{self._root}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def table(self, name: str) -> DataFrame:
        rows = landed.read_table(self.spark, self.data_dir, name)
        if self.before is None or name not in landed.ARRIVED:
            return rows
        return rows.where(F.col(landed.ARRIVED[name]) < F.lit(self.before).cast("timestamp_ntz"))

    # -- chain --------------------------------------------------------------

    @cached_property
    def chain_logs(self) -> DataFrame:
        return self.table("chain_logs")

    @cached_property
    def block_times(self) -> DataFrame:
        return landed.scan_block_times(self.table("block_headers"))

    @cached_property
    def latest_logs(self) -> DataFrame:
        return L.dedupe_by_key(self.chain_logs)

    @cached_property
    def landings(self) -> DataFrame:
        """Every order-fill log decoded once, with its reject reason and the span of time
        in which it was its key's latest landing."""
        spans = L.select_contracts(L.landing_spans(self.chain_logs), "all")
        return self._cut(L.classify_logs(spans, "until"), "landings")

    def classified(self, mode: str = "all") -> DataFrame:
        """Latest landing of every selected log of ``mode`` with its reject reason."""
        return self.landings.where(F.col("until").isNull() & L.in_mode(mode)).drop("until")

    def fills(self, mode: str = "all") -> DataFrame:
        """Decoded fills of ``mode`` with block times.

        A view of ``landings``: once there are too many blocks to broadcast, a report
        moves only the columns it reads to their times, and none if it reads no time.
        """
        if mode not in self._fills:
            self._fills[mode] = L.attach_block_time(L.decoded_fills(self.classified(mode)), self.block_times)
        return self._fills[mode]

    def rejected(self, mode: str = "all") -> DataFrame:
        return L.rejected_logs(self.classified(mode))

    # -- listing ------------------------------------------------------------

    @cached_property
    def listing_payloads(self) -> DataFrame:
        return landed.scan_listing_pages(self.table("clob_pages"))

    @cached_property
    def listing_parsed(self) -> DataFrame:
        return self._cut(M.parse_listing_payloads(self.listing_payloads), "listing_parsed")

    @cached_property
    def clob_markets(self) -> DataFrame:
        return M.normalize_clob_markets(self.listing_parsed)

    @cached_property
    def clob_tokens(self) -> DataFrame:
        return M.explode_clob_tokens(self.listing_parsed)

    @cached_property
    def listing_markets(self) -> DataFrame:
        """The markets table after the listing load."""
        return M.market_sync_markets(self.clob_markets)

    @cached_property
    def listing_tokens(self) -> DataFrame:
        """The tokens table after the listing load."""
        return M.upsert_tokens(self.clob_tokens)

    # -- lookups and backfill ------------------------------------------------

    @cached_property
    def lookup_parsed(self) -> DataFrame:
        return self._cut(M.parse_lookup_payloads(landed.scan_lookup_responses(self.table("gamma_responses"))), "lookup_parsed")

    @cached_property
    def gamma_markets(self) -> DataFrame:
        return M.normalize_gamma_markets(self.lookup_parsed)

    @cached_property
    def gamma_tokens(self) -> DataFrame:
        return M.zip_gamma_tokens(self.lookup_parsed)

    def unmatched_token_ids(self, fills: DataFrame | None = None, tokens: DataFrame | None = None) -> DataFrame:
        """Distinct traded token ids with no equal token id in ``tokens``
        (default: the listing tokens); exact text comparison."""
        fills = self.fills("all") if fills is None else fills
        tokens = self.listing_tokens if tokens is None else tokens
        return fills.select("token_id").distinct().join(tokens.select("token_id"), "token_id", "left_anti")

    @cached_property
    def backfill(self) -> tuple[DataFrame, DataFrame]:
        return M.backfill_markets(self.gamma_markets, self.gamma_tokens, self.table("gamma_responses"), self.unmatched_token_ids())

    @cached_property
    def catalog_markets(self) -> DataFrame:
        return self._cut(M.overlay(self.listing_markets, self.backfill[0], "condition_id"), "markets")

    @cached_property
    def catalog_tokens(self) -> DataFrame:
        return self._cut(M.overlay(self.listing_tokens, self.backfill[1], "token_id"), "tokens")

    # -- trades -------------------------------------------------------------

    @cached_property
    def trades(self) -> DataFrame:
        return T.trades(self.fills("all"), self.catalog_tokens, self.catalog_markets)

    @cached_property
    def priced_fills(self) -> DataFrame:
        """Trades without their token and market: for reports that need neither,
        which then read no listing or lookup and join nothing."""
        empty = F.lit(None).cast("string")
        return T.trade_economics(self.fills("all")).withColumns({"question": empty, "outcome": empty})

    def priced_legs(self, *extra: str) -> DataFrame:
        """Legs of ``priced_fills``."""
        return T.participant_legs(self.priced_fills, tuple(extra))

    @cached_property
    def legs(self) -> DataFrame:
        return T.participant_legs(self.trades)

    def legs_with(self, *extra: str) -> DataFrame:
        """Legs carrying extra trade columns such as block_time or condition_id."""
        return T.participant_legs(self.trades, tuple(extra))

    def register_views(self) -> None:
        """Expose markets, tokens, order_fills and the live trades view to SQL."""
        self.catalog_markets.createOrReplaceTempView("markets")
        self.catalog_tokens.createOrReplaceTempView("tokens")
        self.fills("all").createOrReplaceTempView("order_fills")
        self.trades.createOrReplaceTempView("trades")


def first_row_value(df: DataFrame, column: str):
    """The single value of a one-row DataFrame (a bound, not data)."""
    row = df.select(F.col(column)).first()
    return None if row is None else row[0]
