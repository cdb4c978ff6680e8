"""Trades kept by four streams equal the batch's, whatever arrives first and wherever a stream stops."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from marketfills.ledger import Ledger
from marketfills.operators import metadata as M
from marketfills.sources.landed import read_table
from marketfills.streaming import landings as LD
from marketfills.streaming import pipelines as S
from marketfills.streaming import trades as ST

ORDER = {"chain_logs": "unix_micros(cast(landed_at AS timestamp))", "block_headers": "number", "clob_pages": "page_id", "gamma_responses": "response_id"}


def rows_of(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def batch(spark, data_root):
    lg = Ledger(spark, f"{data_root}/odd")
    head = lg.chain_logs.agg(F.max("block_number")).first()[0]
    confirmed = F.col("block_number") < head - 64
    markets = M.quarantine_markets(lg.listing_parsed)
    return [rows_of(df) for df in (lg.trades.where(confirmed), lg.rejected("all").where(confirmed), markets)]


@pytest.mark.parametrize("first", ["chain_logs", "clob_pages"])
def test_streamed_trades_equal_the_batch(spark, scratch, data_root, batch, monkeypatch, first):
    """One input arrives whole before the others; these follow in two parts. With the
    listing ahead, every table that a trigger writes first ends in a stop."""
    stopped, real = set(), LD.replace

    def stop(rows, path, *partitions):
        real(rows, path, *partitions)
        if first == "clob_pages" and path not in stopped:
            stopped.add(path)
            raise InterruptedError

    for module in (LD, S, ST):
        monkeypatch.setattr(module, "replace", stop)

    def arrive(name, part):
        rows = read_table(spark, f"{data_root}/odd", name)
        if part is not None:
            middle = rows.select(F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {ORDER[name]})")).first()[0]
            later = F.coalesce(F.expr(ORDER[name]) > F.lit(middle), F.lit(True))
            rows = rows.where(later if part else ~later)
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/landing/{name}")
        for _ in range(12):
            try:
                return ST.stream_trades({name: S.file_stream(spark, f"{scratch}/landing/{name}", name)}, f"{scratch}/trades")
            except StreamingQueryException:
                pass
        raise AssertionError("the stream never finished")

    arrive(first, None)
    for part in (0, 1):
        for name in ORDER:
            if name != first:
                arrive(name, part)
    lg = ST.StreamedLedger(spark, f"{scratch}/trades")
    assert bool(stopped) == (first == "clob_pages")
    assert [rows_of(df) for df in (lg.confirmed_trades(), lg.rejected(), lg.rejected_markets())] == batch
