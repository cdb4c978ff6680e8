"""Packed ids: shorter, and the same texts again."""

from marketfills.functions.packing import packed, unpacked

# Made-up ids, some of them malformed.
TEXTS = ["0x" + "ab" * 20, "0xABcd", "0xabc", "0x", "0xzz", "", "0", "00", "012", "12", "7" * 77, "7" * 78, "AB", "ab", "é", None]


def test_every_text_comes_back_and_stays_distinct(spark):
    rows = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    got = rows.select("text", packed(rows.text).alias("bytes")).select("text", "bytes", unpacked("bytes").alias("again")).collect()
    assert [r.again for r in got] == TEXTS
    assert len({r.bytes and bytes(r.bytes) for r in got}) == len(TEXTS)
    assert {len(r.bytes) for r in got if r.text and len(r.text) > 40} == {21, 40}
