"""Loads that stop, run again and meet logs that move, repeat or vanish."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from marketfills.jobs import fills as FJ
from marketfills.operators import logs as L
from marketfills.sources.landed import read_table, scan_block_times
from marketfills.streaming import landings as LD
from marketfills.streaming import pipelines as S

from .encode import Fill, headers_frame, logs_frame, series

KEY = ["transaction_hash", "log_index"]


def rows_of(df):
    return sorted(map(str, df.collect()))


@pytest.fixture
def times(spark):
    return scan_block_times(headers_frame(spark, [(1_000, "1700000000")]))


def test_keys_are_stored_once_wherever_their_block_moves(spark, scratch, times):
    store = FJ.FillStore(spark, scratch)
    fills = lambda *rows: L.decode_fills(logs_frame(spark, rows), times, "all")
    assert store.append_new(fills(Fill(1).log(), Fill(2).log()), "one") == 2
    assert store.append_new(fills(Fill(1, block=900_000).log(), Fill(3).log(), Fill(3).log()), "two") == 1
    assert store.fills().count() == 3


def test_loads_continue_from_the_cursor(spark, scratch, times):
    logs, store = logs_frame(spark, [f.log() for f in series(90)]), FJ.FillStore(spark, scratch)
    runs = [FJ.chain_sync(store, logs, times, to_block=end, buffer=9) for end in (1_040, None, None)]
    assert [(r["start_block"], r["end_block"], r["inserted"]) for r in runs] == [(1_000, 1_040, 40), (1_040, 1_080, 40), (1_080, 1_080, 0)]
    assert [tuple(r)[:3] for r in FJ.ingest_progress(store.progress()).collect()] == [("order_filled:v2", 1_080, 80)]


def test_range_takes_the_latest_landing_from_outside_it(spark, scratch, times):
    rows = [f.log() for f in series(10)] + [Fill(3).log(minutes=9, block_number=5_000), Fill(4).log(minutes=9, block_number=5_000, removed=True)]
    store = FJ.FillStore(spark, scratch)
    assert FJ.chain_sync(store, logs_frame(spark, rows), times, to_block=1_010)["inserted"] == 8


@pytest.mark.parametrize("step", ["quarantine_rows", "append_new", "record_progress"])
def test_stopped_load_leaves_the_records_of_a_clean_one(spark, scratch, times, step):
    logs = logs_frame(spark, [f.log() for f in series(30)] + [Fill(77, block=1_005).log(removed=True)])
    clean, stopped = (FJ.FillStore(spark, os.path.join(scratch, name)) for name in ("clean", "stopped"))
    FJ.chain_sync(clean, logs, times, to_block=1_025)
    real = getattr(stopped, step)

    def stop(*args):
        if step != "record_progress":
            real(*args)
        raise InterruptedError

    setattr(stopped, step, stop)
    with pytest.raises(InterruptedError):
        FJ.chain_sync(stopped, logs, times, to_block=1_025)
    setattr(stopped, step, real)
    FJ.chain_sync(stopped, logs, times, to_block=1_025)
    assert rows_of(stopped.fills()) == rows_of(clean.fills())
    assert rows_of(stopped.quarantine()) == rows_of(clean.quarantine())
    cursor = lambda store: rows_of(FJ.ingest_progress(store.progress()).select("stream", "last_block", "rows_seen"))
    assert cursor(stopped) == cursor(clean)


@pytest.mark.parametrize("files", [1, 4])
def test_streams_equal_their_batch_results_however_logs_arrive(spark, scratch, data_root, files):
    logs = read_table(spark, f"{data_root}/odd", "chain_logs")
    times = scan_block_times(read_table(spark, f"{data_root}/odd", "block_headers"))
    when = logs.select(F.unix_micros(F.col("landed_at").cast("timestamp")).alias("t"))
    cuts = when.approxQuantile("t", [k / files for k in range(1, files)], 0) if files > 1 else []
    landing, part = os.path.join(scratch, "landing"), sum((F.unix_micros(F.col("landed_at").cast("timestamp")) > c).cast("int") for c in cuts) if cuts else F.lit(0)
    for k in range(files):
        logs.where(part == k).coalesce(1).write.mode("append").parquet(landing)
    source = lambda: S.file_stream(spark, landing, "chain_logs", max_files_per_trigger=1)
    S.stream_fills(source(), times, f"{scratch}/fills", "all")
    head = logs.agg(F.max("block_number")).first()[0]
    batch = L.decode_fills(logs, times, "all")
    assert rows_of(S.streamed_fills(spark, f"{scratch}/fills")) == rows_of(batch.where(F.col("block_number") < head - 64))
    S.stream_fill_changes(source(), times, f"{scratch}/changes")
    timed = batch.where("block_timestamp is not null")
    assert S.hourly_volume_view(spark, f"{scratch}/changes").agg(F.sum("fills")).first()[0] == timed.count()


def test_held_back_blocks_follow_in_a_later_trigger(spark, scratch, times):
    landing = os.path.join(scratch, "landing")
    run = lambda: S.stream_fills(S.file_stream(spark, landing, "chain_logs"), times, f"{scratch}/s", buffer=10)
    stored = lambda: {r["block_number"] for r in S.streamed_fills(spark, f"{scratch}/s").collect()}
    logs_frame(spark, [f.log() for f in series(50)]).write.parquet(landing)
    run()
    assert stored() == set(range(1_000, 1_039))
    logs_frame(spark, [f.log(minutes=60) for f in series(5, start=60)] + [Fill(0).log(minutes=60, removed=True)]).write.mode("append").parquet(landing)
    run()
    assert stored() == set(range(1_001, 1_050))


def test_repairs_follow_moved_changed_removed_and_late_logs(spark, scratch, times):
    store = FJ.FillStore(spark, scratch)
    first = [f.log() for f in series(6)]
    later = [Fill(0).log(minutes=9, removed=True), Fill(1, block=9_000).log(minutes=9), Fill(2, fee=1, block=1_002).log(minutes=9),
             Fill(3, block=1_003).log(minutes=9), Fill(7, block=1_007).log(minutes=9), Fill(8, block=9_000).log(minutes=9)]
    store.append_new(L.decode_fills(logs_frame(spark, first), times, "all"), "one")
    current = L.decode_fills(logs_frame(spark, first + later), times, "all")
    found = {int(r["transaction_hash"], 16): (r["action"], r["block_number"]) for r in store.repair(current, 2_000).collect()}
    assert found == {0: ("delete", 1_000), 1: ("update", 9_000), 2: ("update", 1_002), 7: ("insert", 1_007)}
    assert rows_of(store.fills()) == rows_of(current.where(F.col("log_index") != 8))
    assert store.repair(current, 2_000).count() == 0
    assert store.repair(current, 10_000).count() == 1
    assert rows_of(store.fills()) == rows_of(current)


def test_replay_report_equals_loads_never_stopped(spark, scratch, times):
    logs = logs_frame(spark, [f.log() for f in series(100)] + [Fill(k, "v1", block=1_010).log() for k in range(200, 204)])
    rows = {r["stream"]: tuple(r)[1:] for r in FJ.replay_report(FJ.FillStore(spark, f"{scratch}/stopped"), logs, times).collect()}
    clean = FJ.FillStore(spark, f"{scratch}/clean")
    runs = [FJ.chain_sync(clean, logs, times, mode) for mode in ("v2", "v1", "all")]
    assert rows == {r["stream"]: (r["inserted"], r["last_block"], r["inserted"]) for r in runs}
    assert [r["inserted"] for r in runs] == [35, 4, 0]


def test_stopped_stream_leaves_the_tables_of_a_clean_one(spark, scratch, times, monkeypatch):
    """Every trigger stops after each of three steps, and runs again."""
    first = [f.log() for f in series(40)] + [Fill(77, block=1_005).log(removed=True)]
    second = [f.log(minutes=1_500) for f in series(5, start=60)] + [Fill(3).log(minutes=1_500, removed=True), Fill(4, fee=1, block=1_004).log(minutes=1_500)]
    logs, real, stopped = logs_frame(spark, first + second), S.replace, set()

    def stop(rows, path, *partitions):
        real(rows, path, *partitions)
        if any(f"/stopped/{step}/" in path for step in ("latest", "outcomes", "commits")) and path not in stopped:
            stopped.add(path)
            raise InterruptedError

    monkeypatch.setattr(S, "replace", stop)
    monkeypatch.setattr(LD, "replace", stop)

    def start(source, name):
        for _ in range(4):
            try:
                return S.stream_fills(source, times, f"{scratch}/{name}", buffer=10)
            except StreamingQueryException:
                pass

    for name in ("clean", "stopped"):
        S.replay_by_day(logs, f"{scratch}/{name}-days", lambda source: start(source, name))
    assert len(stopped) == 6
    tables = [S.streamed_fills(spark, f"{scratch}/{name}", "promoted_on") for name in ("clean", "stopped")]
    assert rows_of(tables[0]) == rows_of(tables[1])
    promoted = {int(r.transaction_hash, 16): r.promoted_on.day for r in tables[0].collect()}
    assert promoted == {k: 1 if k < 29 else 2 for k in range(40) if k != 3}
    for view in (S.streamed_rejects, lambda s, root: FJ.ingest_progress(S.stream_progress(s, root)).drop("updated_at")):
        assert rows_of(view(spark, f"{scratch}/clean")) == rows_of(view(spark, f"{scratch}/stopped")) != []


def test_triggers_write_key_buckets_without_moving_rows(spark, scratch):
    rows = spark.range(0, 1_000, 1, 4).withColumn("bucket", F.col("id") % 2)
    LD.replace(rows, f"{scratch}/rows", "bucket")
    written = spark.read.parquet(f"{scratch}/rows")
    assert len(written.inputFiles()) == 8 and written.count() == 1_000


def test_only_fills_that_differ_are_compared_whole(spark, times):
    first = [f.log() for f in series(300)]
    old = L.decode_fills(logs_frame(spark, first), times, "all")
    new = L.decode_fills(logs_frame(spark, first + [Fill(1, fee=1).log(minutes=9), Fill(2).log(minutes=9, removed=True), Fill(900).log()]), times, "all")
    keys = [{int(r.transaction_hash, 16) for r in side.collect()} for side in L.differing(old, new)]
    assert keys == [{1, 2}, {1, 900}]


@pytest.mark.parametrize("pieces, spread", [(1, True), (3, False)])
def test_only_tables_of_few_pieces_are_spread(spark, pieces, spread):
    """The session has four cores."""
    once, _ = L.split_repeated(logs_frame(spark, [f.log() for f in series(40)]).coalesce(pieces))
    assert ("REPARTITION_BY_COL" in once._jdf.queryExecution().toString()) == spread
