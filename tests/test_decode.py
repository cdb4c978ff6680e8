"""Fills encoded as logs and decoded again, every reject rule, and 256-bit words."""

import random
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketfills.functions.hexmath import with_uint256_text, word_to_decimal38
from marketfills.operators import logs as L
from marketfills.sources.landed import CHAIN_LOGS, scan_block_times

from .encode import CONTRACT, Fill, headers_frame, logs_frame, random_fills


def decoded(spark, rows):
    classified = L.classify_logs(L.dedupe_by_key(logs_frame(spark, rows)))
    return {(r["transaction_hash"], r["log_index"]): r.asDict() for r in classified.collect()}


def reason(spark, row):
    (found,) = decoded(spark, [row]).values()
    return found["reject_reason"]


def test_fills_survive_encoding(spark):
    fills = random_fills(400, seed=3)
    case = random.Random(4)
    rows = []
    for fill in fills:
        row = fill.log()
        if case.random() < 0.5:
            row |= {"data": row["data"][2:].upper(), "address": row["address"].upper().replace("0X", "0x"), "topics": [t.upper().replace("0X", "0x") for t in row["topics"]]}
        if case.random() < 0.2:
            row["data"] += "ff" * 32
        rows.append(row)
    got = decoded(spark, rows)
    assert len(got) == len(fills)
    for fill in fills:
        row = got[fill.key]
        assert row["reject_reason"] is None
        for name, value in fill.expected().items():
            assert (int(row[name]) if name.endswith("filled") or name == "fee" else row[name]) == value, (fill, name)


def with_word(place, value):
    fill = Fill(1)
    words = fill.words()
    words[place] = value
    return fill.log(data="".join(f"{w:064x}" for w in words))


@pytest.mark.parametrize("row, expected", [
    (Fill(1).log(removed=True, data="0x"), "removed"),
    (Fill(1).log(topics=[Fill(1).log()["topics"][0], "0x2", "", None]), "too_few_topics"),
    (Fill(1).log(topics=["0x" + "7" * 64, "0x2", "0x3", "0x4"]), "unknown_topic"),
    (Fill(1).log(data=Fill(1).log()["data"][:-1]), "short_payload"),
    (Fill(1).log(data=None), "short_payload"),
    (Fill(1).log(data="0x" + "x" + Fill(1).log()["data"][3:]), "bad_hex"),
    (Fill(1, "v1").log(data="".join(f"{w:064x}" for w in (4, 9, 1, 1, 0))), "no_collateral_leg"),
    (with_word(0, 3), "invalid_side"),
    (with_word(3, 10**38), "amount_overflow"),
    (with_word(3, 10**38 - 1), None),
])
def test_reject_rules(spark, row, expected):
    assert reason(spark, row) == expected


def test_latest_landing_wins_whatever_its_block(spark):
    fill = Fill(8)
    moved = fill.log(minutes=5, block_number=9)
    (row,) = decoded(spark, [fill.log(minutes=9, removed=True), moved, fill.log(minutes=9), fill.log()]).values()
    assert row["reject_reason"] == "removed"
    (row,) = decoded(spark, [moved, fill.log()]).values()
    assert row["block_number"] == 9


def test_block_times(spark):
    rows = [(1, " 1700000000 "), (1, "0x10"), (2, "0x10"), (3, "soon"), (3, ""), (4, None)]
    times = {r[0]: r[1] for r in scan_block_times(headers_frame(spark, rows)).collect()}
    assert times == {1: 1_700_000_000, 2: 16}
    fills = L.decode_fills(logs_frame(spark, [Fill(k, block=k).log() for k in (1, 3)]), scan_block_times(headers_frame(spark, rows)))
    assert {r["block_number"]: r["block_timestamp"] for r in fills.collect()} == {1: 1_700_000_000, 3: None}


def test_modes_select_by_contract_and_signature(spark):
    rows = [Fill(1).log(), Fill(2, "v1").log(), Fill(3).log(address="0x" + "5" * 40), Fill(4).log(address=CONTRACT["v1"]), Fill(5).log(address=None)]
    found = {mode: {r["log_index"] for r in L.select_contracts(logs_frame(spark, rows), mode).collect()} for mode in ("v1", "v2", "all", "both")}
    assert found == {"v1": {2}, "v2": {1}, "all": {1, 2, 4}, "both": {1, 2, 4}}
    with pytest.raises(ValueError):
        L.select_contracts(logs_frame(spark, rows), "v3")


def test_strict_mode_fails_on_undecodable_logs_only(spark):
    with pytest.raises(Exception, match="undecodable"):
        L.rejected_logs(L.classify_logs(logs_frame(spark, [with_word(0, 3)])), strict=True).collect()
    assert L.rejected_logs(L.classify_logs(logs_frame(spark, [Fill(1).log(removed=True)])), strict=True).count() == 1


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(0, 2**256 - 1) | st.integers(0, 10**39), min_size=1, max_size=40))
def test_words_as_text_and_amounts(spark, values):
    words = spark.createDataFrame([(k, f"{v:064x}") for k, v in enumerate(values)], "k int, w string")
    rows = with_uint256_text(words, "w", "text").withColumn("amount", word_to_decimal38(F.col("w"))).orderBy("k").collect()
    assert [r["text"] for r in rows] == [str(v) for v in values]
    assert [None if r["amount"] is None else int(r["amount"]) for r in rows] == [v if v < 10**38 else None for v in values]


def test_only_repeated_keys_are_ordered(spark):
    """Logs that landed once need no ordering by key. The rows are made up."""
    day = lambda d: datetime(2026, 9, d)
    rows = [(f"0x{k:02x}", k % 3, 10 + k, None, None, None, None, day(1)) for k in range(40)]
    rows += [("0x05", 2, 70, None, None, None, True, day(3)), ("0x05", 2, 60, None, None, None, None, day(2)), (None, 1, 5, None, None, None, None, day(1)), ("0x", 1, 6, None, None, None, None, day(1))]
    logs = spark.createDataFrame(rows, CHAIN_LOGS)
    once, again = L.split_repeated(logs.withColumn("transaction_hash", L.log_key_hash(F.col("transaction_hash"))))
    assert sorted((r.transaction_hash, r.log_index) for r in again.collect()) == [("0x", 1)] * 2 + [("0x05", 2)] * 3
    assert once.count() == 39
    spans = {(r.transaction_hash, r.block_number): r.until for r in L.landing_spans(logs).collect()}
    assert len(spans) == 43 and spans["0x05", 15] == day(2) and spans["0x05", 60] == day(3)
    assert spans["0x05", 70] is None and spans["0x", 6] is None and ("0x", 5) not in spans
