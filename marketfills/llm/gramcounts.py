"""Counts of n-gram hashes over a whole collection, joined back to its texts.

An exploded row for every n-gram of every text would be many times the input.
Here a task explodes the n-grams of a chunk of texts into sorted arrays, and
ranges of the hash space (buckets) travel packed: a bucket adds up what all
chunks sent and answers each chunk with the totals of the n-grams it sent. Chunks
and buckets are spread by hashes, so a frequent n-gram is one number per chunk.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import table_of, text_bytes

#: Takes a chunk's texts; returns sorted distinct hashes and the chunk's count of each.
Counter = Callable[[pa.ChunkedArray], tuple[np.ndarray, np.ndarray]]

CHUNK_BYTES, LEAST_CHUNKS, BUCKET_GRAMS = 8_000_000, 96, 2_000_000


def _pack(values: np.ndarray) -> list[bytes]:
    """Byte planes, each compressed alone: the low ones are random, the high ones mostly zero."""
    return [zstandard.compress(plane.tobytes(), 1) for plane in values.view(np.uint8).reshape(len(values), values.itemsize).T]


def _unpack(planes: list[bytes], kind) -> np.ndarray:
    return np.stack([np.frombuffer(zstandard.decompress(p), np.uint8) for p in planes], axis=1).view(kind).reshape(-1)


def _differences(values: np.ndarray) -> np.ndarray:
    return np.diff(values, prepend=np.zeros(1, values.dtype))


def join_counts(docs: DataFrame, id_col: str, text_col: str, count: Counter, finish: Callable, schema: str, grams_per_word: int = 1) -> DataFrame:
    """Call ``finish(chunk, grams, totals)`` on every chunk of texts.

    ``chunk`` is an Arrow table with columns ``id`` and ``text``; ``grams`` are
    the hashes that ``count`` finds in it and ``totals`` their counts over all of
    ``docs``. ``finish`` returns an Arrow table of ``schema``.
    """
    size = text_bytes(docs, text_col)
    chunks = max(LEAST_CHUNKS, -(-size // CHUNK_BYTES))
    buckets = max(LEAST_CHUNKS, -(-size * grams_per_word // (6 * BUCKET_GRAMS)))
    edges = np.array([2**64 * k // buckets for k in range(1, buckets)], np.uint64)
    held = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    held = held.withColumn("chunk", F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(chunks)).cast("int"))

    def send(table: pa.Table) -> pa.Table:
        grams, counts = count(table.column("text"))
        cuts = np.searchsorted(grams, edges)
        parts = [(k, g, c) for k, (g, c) in enumerate(zip(np.split(grams, cuts), np.split(counts.astype(np.uint32), cuts))) if len(g)]
        return table_of(sent, bucket=[p[0] for p in parts], chunk=[table.column("chunk")[0].as_py()] * len(parts),
                        grams=[_pack(_differences(p[1])) for p in parts], counts=[_pack(p[2]) for p in parts])

    def add_up(table: pa.Table) -> pa.Table:
        grams = [np.cumsum(_unpack(x.as_py(), np.uint64), dtype=np.uint64) for x in table.column("grams")]
        counts = np.concatenate([_unpack(x.as_py(), np.uint32) for x in table.column("counts")])
        cuts = np.cumsum([len(g) for g in grams])[:-1]
        _, place = np.unique(np.concatenate(grams), return_inverse=True)
        totals = np.bincount(place, weights=counts).astype(np.uint64)[place]
        return table_of(answered, chunk=table.column("chunk").to_pylist(), bucket=table.column("bucket").to_pylist(),
                        totals=[_pack(t) for t in np.split(totals, cuts)])

    def close(table: pa.Table, answers: pa.Table) -> pa.Table:
        grams, _ = count(table.column("text"))
        order = np.argsort(answers.column("bucket").to_numpy())
        packed = answers.column("totals").to_pylist()
        totals = np.concatenate([_unpack(packed[k], np.uint64) for k in order]) if len(order) else np.zeros(0, np.uint64)
        return finish(table, grams, totals)

    sent, answered = "bucket int, chunk int, grams array<binary>, counts array<binary>", "chunk int, bucket int, totals array<binary>"
    answers = held.groupBy("chunk").applyInArrow(send, sent).groupBy("bucket").applyInArrow(add_up, answered)
    return held.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(close, schema)
