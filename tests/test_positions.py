"""Lot matching, market states and load coverage against plain loops over the same rows."""

from collections import defaultdict, deque

import pandas as pd
import pytest

from marketfills.ledger import Ledger
from marketfills.operators import logs as L
from marketfills.plans import coverage, lots

KEY = ["transaction_hash", "log_index"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def ledger(spark, data_root, request):
    return Ledger(spark, f"{data_root}/{request.param}")


def test_lots_equal_a_queue_per_position(ledger, monkeypatch):
    monkeypatch.setattr(lots, "SPAN", 20_000)
    legs = ledger.priced_legs("block_number").where("signed_shares <> 0").toPandas().sort_values(["block_number", "log_index", "transaction_hash"])
    queues, want = defaultdict(deque), defaultdict(lambda: [0.0, 0.0])
    for leg in legs.itertuples():
        queue, left, cash = queues[leg.address, leg.token_id], abs(leg.signed_shares), leg.signed_usd
        position, price = want[leg.address, leg.token_id], leg.signed_usd / abs(leg.signed_shares)
        while left > 0 and queue and queue[0][0] * leg.signed_shares < 0:
            open_, its_price = queue[0]
            met = min(left, abs(open_))
            position[0] += met
            position[1] += met * (price + its_price)
            left -= met
            if met == abs(open_):
                queue.popleft()
            else:
                queue[0] = (open_ - met if open_ > 0 else open_ + met, its_price)
        if left > 0:
            queue.append((left if leg.signed_shares > 0 else -left, price))
    got = {(r.address, r.token_id): r for r in lots.fifo_realized_pnl(ledger.priced_legs("block_number")).collect()}
    assert got.keys() == want.keys() and any(matched for matched, _ in want.values())
    for key, (matched, realized) in want.items():
        size = legs[(legs.address == key[0]) & (legs.token_id == key[1])] if matched else None
        near = 1e-9 * (1 + (size.usd_size.sum() + size.signed_shares.abs().sum() if matched else 0))
        queue = queues[key]
        assert got[key].matched_shares == pytest.approx(matched, abs=near, rel=1e-9)
        assert got[key].realized_usd == pytest.approx(realized, abs=near, rel=1e-9)
        assert got[key].open_shares == pytest.approx(sum(n for n, _ in queue), abs=near, rel=1e-9)
        assert got[key].open_usd == pytest.approx(sum(abs(n) * p for n, p in queue), abs=near, rel=1e-9)


def test_coverage_equals_decoding_anew_at_every_moment(spark, ledger):
    progress = ledger.table("load_progress").toPandas()
    modes = {f"order_filled:{mode}": mode for mode in coverage.MODES}
    progress = progress[progress.stream.isin(modes)].sort_values("committed_at")
    final = {s: L.decode_fills(ledger.chain_logs, ledger.block_times, mode).select(*KEY, "block_number").toPandas() for s, mode in modes.items()}
    decoded = ledger.landings.where("reject_reason is null").select(*KEY, "landed_at", "until", "exchange_version").toPandas()
    spans = {key: list(rows.itertuples()) for key, rows in decoded.groupby(KEY)}
    status = defaultdict(dict)
    for stream in modes:
        commits = [(c.committed_at, c.next_block) for c in progress[progress.stream == stream].itertuples()]
        for fill in final[stream].itertuples():
            passed = next((when for when, upto in commits if upto > fill.block_number), None)
            if passed is not None:
                then = any(s.landed_at <= passed and (pd.isna(s.until) or passed < s.until) for s in spans[fill.transaction_hash, fill.log_index])
                status[fill.transaction_hash, fill.log_index, fill.block_number][stream] = (passed, not then)
    want = defaultdict(list)
    for (_, _, block), streams in status.items():
        for stream, (passed, missed) in streams.items():
            if missed:
                want[stream, passed].append((block, all(m for _, m in streams.values())))
    got = {(r.stream, pd.Timestamp(r.passed_at)): tuple(r)[2:] for r in coverage.load_coverage(ledger.landings, ledger.table("load_progress")).collect()}
    assert got == {k: (min(b for b, _ in v), max(b for b, _ in v) + 1, len(v), sum(s for _, s in v)) for k, v in want.items()}
