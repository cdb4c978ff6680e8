"""Byte-level BPE with a rank file, in two tiers.

A minimal perfect hash over the vocabulary resolves every pre-token that is an
entry as a whole. The others are merged from single bytes: linked spans of the
pre-token, and a heap of the neighbouring pairs by rank. Each worker remembers
the pieces that it has met, so repeated words cost one lookup.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode's white space, which ``\s`` of the pattern means.
SPACE = r"\p{White_Space}"
#: Pieces that a worker remembers with their ids, at about 200 bytes each.
REMEMBERED = 1_000_000

#: Finds a space with white space on both sides. In a text without one, matches of the
#: pattern end before every space, so the pieces between spaces can be looked up whole.
between_spaces = re.compile(r"\s \s").search


def pieces_of(text: str) -> list[str]:
    """``text`` cut before every space; nothing for an empty text."""
    first, *rest = text.split(" ")
    pieces = [" " + piece for piece in rest]
    return [first, *pieces] if first else pieces


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file, in order of their rank."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError("ranks must run from 0 without gaps")
    return [token for _, token in ranked]


class PerfectHash:
    """A minimal perfect hash: every key has its own slot among exactly ``len(keys)``.

    Keys fall into small buckets. From the largest bucket on, each gets the first
    seed that sends its keys to free slots; buckets of one key take what is left
    and hold their slot directly, as a negative number.
    """

    def __init__(self, keys: list[bytes]):
        n = self.n = len(keys)
        buckets: list[list[int]] = [[] for _ in range(n // 4 + 1)]
        for k, key in enumerate(keys):
            buckets[xxhash.xxh3_64_intdigest(key) % len(buckets)].append(k)
        self.seeds, self.rank = [0] * len(buckets), [-1] * n
        free = None
        for b in sorted(range(len(buckets)), key=lambda b: -len(buckets[b])):
            held = buckets[b]
            if not held:
                break
            if len(held) == 1:
                free = free or (s for s in range(n) if self.rank[s] < 0)
                slots = [next(free)]
                self.seeds[b] = -slots[0] - 1
            else:
                seed = 1
                while len(set(slots := [xxhash.xxh3_64_intdigest(keys[k], seed) % n for k in held])) < len(held) or any(self.rank[s] >= 0 for s in slots):
                    seed += 1
                self.seeds[b] = seed
            for s, k in zip(slots, held):
                self.rank[s] = k

    def candidate(self, key: bytes) -> int:
        """The only rank that ``key`` can have; the caller compares the keys."""
        seed = self.seeds[xxhash.xxh3_64_intdigest(key) % len(self.seeds)]
        return self.rank[-seed - 1 if seed < 0 else xxhash.xxh3_64_intdigest(key, seed) % self.n]


class Codec:
    """Encodes text to ids and ids back to bytes, for one vocabulary."""

    def __init__(self, tokens: list[bytes], pattern: str = PATTERN):
        self.tokens, self.pattern = tokens, pattern
        self.whole = PerfectHash(tokens)
        self._prepare()

    def _prepare(self) -> None:
        pattern = self.pattern.replace(r"[^\s", rf"[^{SPACE}").replace(r"\s", SPACE).replace(r"\S", r"\P{White_Space}")
        self.split = regex.compile(pattern).findall
        self.ranks = {token: rank for rank, token in enumerate(self.tokens)}
        self.memory: dict[str, bytes] = {}

    def __getstate__(self):
        return {k: getattr(self, k) for k in ("tokens", "pattern", "whole")}

    def __setstate__(self, state):
        self.__dict__ |= state
        self._prepare()

    def merge(self, word: bytes) -> list[int]:
        """Ids of one pre-token that is no entry, merged by lowest rank, leftmost first."""
        n, rank = len(word), self.ranks.get
        after, before = list(range(1, n + 2)), list(range(-1, n))
        heap = [(r, k, k + 2) for k in range(n - 1) if (r := rank(word[k : k + 2])) is not None]
        heapq.heapify(heap)
        gone = bytearray(n)
        while heap:
            _, a, end = heapq.heappop(heap)
            if gone[a] or (b := after[a]) >= n or after[b] != end:
                continue
            gone[b], after[a] = 1, end
            if end < n:
                before[end] = a
                if (r := rank(word[a : after[end]])) is not None:
                    heapq.heappush(heap, (r, a, after[end]))
            if (p := before[a]) >= 0 and (r := rank(word[p:end])) is not None:
                heapq.heappush(heap, (r, p, end))
        ids, a = [], 0
        while a < n:
            ids.append(self.ranks[word[a : after[a]]])
            a = after[a]
        return ids

    def _word(self, match: str) -> bytes:
        word = match.encode()
        rank = self.whole.candidate(word)
        return array("i", (rank,) if self.tokens[rank] == word else self.merge(word)).tobytes()

    def _piece(self, piece: str) -> bytes:
        """Ids of a piece not met before; its pre-tokens may have been, within other pieces."""
        if len(self.memory) >= REMEMBERED:
            self.memory.clear()
        found = []
        for match in self.split(piece):
            ids = self.memory.get(match)
            if ids is None:
                ids = self.memory[match] = self._word(match)
            found.append(ids)
        self.memory[piece] = joined = b"".join(found)
        return joined

    def packed(self, text: str) -> bytes:
        """All ids of ``text``, piece by piece, as 32-bit integers end to end."""
        pieces = self.split(text) if between_spaces(text) else pieces_of(text)
        known, piece_ids = self.memory.get, self._piece
        return b"".join([known(piece) or piece_ids(piece) for piece in pieces])

    def encode(self, text: str) -> list[int]:
        """All ids of ``text``."""
        return np.frombuffer(self.packed(text), np.int32).tolist()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


_codecs: dict[str, Codec] = {}


def _shared_codec(key: str, make) -> Codec:
    """One codec per worker process and vocabulary, so later tasks keep its memory."""
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = make()
    return _codecs[key]


def _slices(size: list[int], most: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Runs of rows of about ``most`` units, so that a batch of long texts leaves in parts."""
    begin = held = 0
    for k, n in enumerate(size):
        held += n
        if held >= most:
            yield begin, k + 1
            begin, held = k + 1, 0
    if begin < len(size):
        yield begin, len(size)


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` (long) and ``ids`` (array<int>) of every whole text.

    Special tokens are ordinary text; null and empty texts give an empty list. The
    rank file is read here and sent to the tasks, which never open it.
    """
    tokens = read_ranks(ranks_path)
    key = xxhash.xxh3_64_hexdigest(b"\0".join(tokens))
    shared = docs.sparkSession.sparkContext.broadcast(Codec(tokens))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _shared_codec(key, lambda: shared.value)
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for a, b in _slices([len(text) for text in texts]):
                packed = [codec.packed(text) for text in texts[a:b]]
                bounds = np.cumsum([0, *map(len, packed)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))
                yield pa.record_batch([batch.column("id").slice(a, b - a), ids], names=["id", "ids"])

    held = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return held.mapInArrow(run, "id long, ids array<int>").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id") -> DataFrame:
    """``encoded`` with ``decoded`` (binary): the bytes that its ``ids`` stand for; null ids give none."""
    tokens = read_ranks(ranks_path)
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entry = shared.value.__getitem__
        for batch in batches:
            ids = batch.column("ids")
            for a, b in _slices(ids.value_lengths().fill_null(0).to_pylist()):
                part = ids.slice(a, b - a)
                texts = [b"".join(map(entry, row.values.to_numpy().tolist())) if row.is_valid else b"" for row in part]
                yield pa.record_batch([batch.column("id").slice(a, b - a), part, pa.array(texts, pa.binary())], names=["id", "ids", "decoded"])

    return encoded.select(F.col(id_col).alias("id"), "ids").mapInArrow(run, "id long, ids array<int>, decoded binary").withColumnRenamed("id", id_col)
