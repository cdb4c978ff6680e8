"""The trades table while logs, block headers, listing pages and lookups keep arriving.

Each of the four inputs is a stream of its own that only records what arrived: decoded
fills by key, headers, typed listing payloads, lookup answers. Nothing waits for another
input. Trades are put together when they are read, so a header, market or correction
that comes after its fills counts from then on, whichever stream runs ahead.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.constants import REORG_BUFFER
from ..ledger import Ledger
from ..operators import logs as L
from ..operators import metadata as M
from ..sources import landed
from .landings import Landings, read, replace
from .pipelines import _run, stream_fills, streamed_fills, streamed_rejects

#: A buffer that holds no block back: unconfirmed fills are recorded, but not shown.
RECORD_ALL = -1


def _listing(pages: DataFrame) -> DataFrame:
    return M.parse_listing_payloads(landed.scan_listing_pages(pages))


#: What is recorded of a trigger's rows.
RECORDED = {"block_headers": lambda rows: rows, "clob_pages": _listing, "gamma_responses": lambda rows: rows}


def stream_trades(inputs: dict[str, DataFrame], root: str, available_now: bool = True) -> list:
    """Start the streams of ``inputs``, named like the landed tables, in their order.

    Every trigger replaces its own folder, so a stream may stop anywhere and run again."""
    def start(name: str, rows: DataFrame):
        if name == "chain_logs":
            untimed = rows.sparkSession.range(0).select(F.col("id").alias("block_number"), F.col("id").alias("block_timestamp"))
            return stream_fills(rows, untimed, f"{root}/chain_logs", "all", RECORD_ALL, available_now)

        def record(batch: DataFrame, trigger: int) -> None:
            replace(RECORDED[name](batch), f"{root}/{name}/rows/trigger={trigger}")

        return _run(rows.writeStream.foreachBatch(record), f"{root}/{name}/checkpoint", available_now)

    return [start(name, rows) for name, rows in inputs.items()]


class StreamedLedger(Ledger):
    """The ledger of everything that ``stream_trades`` has recorded below ``root`` so far."""

    def __init__(self, spark: SparkSession, root: str, buffer: int = REORG_BUFFER):
        super().__init__(spark, root)
        last = Landings(spark, f"{root}/chain_logs").last_commit()
        self.confirmed = F.col("block_number") < (last.head - buffer if last else 0)

    def table(self, name: str) -> DataFrame:
        """What was recorded of a landed table."""
        schema = RECORDED[name](self.spark.createDataFrame([], landed.SCHEMAS[name])).schema
        return read(self.spark, f"{self.data_dir}/{name}/rows", schema)

    @cached_property
    def listing_parsed(self) -> DataFrame:
        return self.table("clob_pages")

    def fills(self, mode: str = "all") -> DataFrame:
        if mode not in self._fills:
            fills = streamed_fills(self.spark, f"{self.data_dir}/chain_logs").where(L.in_mode(mode)).drop("block_timestamp")
            self._fills[mode] = L.attach_block_time(self._cut(fills, f"fills_{mode}"), self.block_times)
        return self._fills[mode]

    def confirmed_trades(self) -> DataFrame:
        """Trades of blocks that lie further back than the buffer."""
        return self.trades.where(self.confirmed)

    def rejected(self, mode: str = "all") -> DataFrame:
        """Confirmed logs that are no fills, with the reason."""
        return streamed_rejects(self.spark, f"{self.data_dir}/chain_logs").where(L.in_mode(mode) & self.confirmed)

    def rejected_markets(self) -> DataFrame:
        return M.quarantine_markets(self.listing_parsed)
