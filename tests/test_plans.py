"""Plan shape: filters and columns reach the Parquet scan, decoding and the
recipes stay in the JVM, and the latest-landing window is trimmed map-side."""

import os

from pyspark.sql import functions as F

from marketfills.ledger import Ledger
from marketfills.operators import logs as L
from marketfills.plans import recipes as R
from marketfills.sources import landed
from marketfills.streaming import pipelines as S

from .encode import Fill, headers_frame, logs_frame, series


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_block_range_and_columns_pushed_to_scan(spark, sf001):
    logs = landed.read_table(spark, sf001, "chain_logs")
    p = plan(landed.scan_logs(logs, 81_300_000, 81_400_000).select("block_number", "log_index"))
    assert "PushedFilters" in p and "GreaterThanOrEqual(block_number,81300000)" in p and "LessThan(block_number," in p
    assert "ReadSchema: struct<log_index:int,block_number:bigint>" in p


def test_decode_runs_without_python(spark, sf001):
    lg = Ledger(spark, sf001, materialize=False)
    p = plan(lg.fills("all"))
    assert "PythonUDF" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_latest_landing_uses_group_limit(spark, sf001):
    logs = landed.read_table(spark, sf001, "chain_logs")
    p = plan(L.dedupe_by_key(logs))
    assert "WindowGroupLimit" in p


def test_recipes_stay_in_jvm_and_top_k(spark, sf001):
    lg = Ledger(spark, sf001)
    for df in (R.top_markets(lg.trades), R.daily_volume(lg.trades), R.top_traders(lg.legs)):
        p = plan(df)
        assert "Python" not in p
    assert "TakeOrderedAndProject" in plan(R.top_markets(lg.trades).select("question", F.col("volume_usd")))


def test_fills_are_a_view_of_the_decoded_logs(spark, scratch):
    logs_frame(spark, [f.log() for f in series(5)]).write.parquet(f"{scratch}/chain_logs.parquet")
    headers_frame(spark, [(1_002, "1700000000")]).write.parquet(f"{scratch}/block_headers.parquet")
    lg = Ledger(spark, scratch)
    assert sorted(lg.fills("all").select("block_number", "block_timestamp").collect())[2] == (1_002, 1_700_000_000)
    assert os.listdir(lg._root) == ["landings"]
    assert "Join" not in plan(lg.fills("all").select("token_id"))


def test_loads_order_only_repeated_keys(spark):
    logs = logs_frame(spark, [f.log() for f in series(9)] + [Fill(3, block=1_003).log(minutes=5, removed=True), Fill(4).log(minutes=5, block_number=7)])
    times = landed.scan_block_times(headers_frame(spark, [(1_002, "1700000000")]))
    fills = L.decode_fills(logs, times, "all")
    assert "Union" in plan(fills)
    assert sorted(r.block_number for r in fills.collect()) == [7, 1_000, 1_001, 1_002, 1_005, 1_006, 1_007, 1_008]
    assert sorted(map(str, L.latest_landings(logs).collect())) == sorted(map(str, L.dedupe_by_key(logs).collect()))


def test_streamed_fills_order_only_keys_settled_repeatedly(spark, scratch):
    logs_frame(spark, [f.log() for f in series(5)]).write.parquet(f"{scratch}/landing")
    times = landed.scan_block_times(headers_frame(spark, [(1_002, "1700000000")]))
    S.stream_fills(S.file_stream(spark, f"{scratch}/landing", "chain_logs"), times, f"{scratch}/fills", buffer=0)
    fills = S.streamed_fills(spark, f"{scratch}/fills", "promoted_on")
    assert "Union" in plan(fills)
    assert sorted((r.block_number, r.block_timestamp, str(r.promoted_on)) for r in fills.collect())[2:] == [(1_002, 1_700_000_000, "2026-09-01"), (1_003, None, "2026-09-01")]
