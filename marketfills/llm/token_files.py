"""Token ids in binary files, with document boundaries in Elias-Fano form.

A file holds the ids of a run of documents end to end, at 2 or 4 bytes each. Where
each document begins, and which documents they are, are two rising sequences: the
low bits of each value lie packed, the high bits are gaps in a bit string, and the
position of every 256th set bit is kept so that any value is found without reading
the rest. That is about two bits a value more than the least possible.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Callable, Collection, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import fresh_folder
from .shared import text_bytes, written

MAGIC, STEP = b"TOKENS1\0", 256
_SEQUENCE, _HEADER = struct.Struct("<QqBQ"), struct.Struct("<8sQQQB")


class EliasFano:
    """A sequence of whole numbers that never falls."""

    def __init__(self, count: int, base: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.count, self.base, self.low_bits, self.low, self.high, self.samples = count, base, low_bits, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        count, base = len(values), int(values[0]) if len(values) else 0
        above = (values - base).view(np.uint64)
        low_bits = max(0, (int(above[-1]) // count).bit_length() - 1) if count else 0
        bits = (above[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        ones = (above >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        high = np.zeros((int(ones[-1]) if count else 0) + 1, np.uint8)
        high[ones] = 1
        return cls(count, base, low_bits, np.packbits(bits.astype(np.uint8).reshape(-1), bitorder="little"), np.packbits(high, bitorder="little"), ones[::STEP].astype(np.uint64))

    def __getitem__(self, k: int) -> int:
        """The value at ``k``: its set bit is searched from the sample before it."""
        if not 0 <= k < self.count:
            raise IndexError(k)
        at, missing = int(self.samples[k // STEP]), k % STEP
        byte, width = at // 8, 64
        skip = at % 8
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte : byte + width], bitorder="little")[skip:])
            if len(ones) > missing or byte + width >= len(self.high):
                break
            width *= 2
        one = byte * 8 + skip + int(ones[missing])
        first = k * self.low_bits
        cut = np.unpackbits(self.low[first // 8 : (first + self.low_bits + 7) // 8], bitorder="little")[first % 8 :][: self.low_bits]
        return self.base + ((one - k) << self.low_bits) + sum(int(bit) << i for i, bit in enumerate(cut))

    def values(self) -> np.ndarray:
        """All values at once."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count] - np.arange(self.count)
        bits = np.unpackbits(self.low, bitorder="little", count=self.count * self.low_bits).reshape(self.count, self.low_bits)
        low = (bits.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(1, dtype=np.uint64)
        return ((ones.astype(np.uint64) << np.uint64(self.low_bits)) + low).view(np.int64) + self.base

    def to_bytes(self) -> bytes:
        arrays = [self.samples.tobytes(), self.low.tobytes(), self.high.tobytes()]
        return _SEQUENCE.pack(self.count, self.base, self.low_bits, len(arrays[2])) + b"".join(arrays)

    @classmethod
    def read(cls, data: memoryview, at: int) -> tuple[EliasFano, int]:
        count, base, low_bits, high = _SEQUENCE.unpack_from(data, at)
        at += _SEQUENCE.size
        cuts = np.cumsum([at, 8 * -(-count // STEP), -(-count * low_bits // 8), high])
        samples, low, high = (np.frombuffer(data[a:b], kind) for a, b, kind in zip(cuts[:-1], cuts[1:], (np.uint64, np.uint8, np.uint8)))
        return cls(count, base, low_bits, low, high, samples), int(cuts[-1])


def pack_file(doc_ids: list[int | None], tokens: list[np.ndarray]) -> bytes:
    """One file's content. ``doc_ids`` rise, null ones first."""
    nulls = sum(i is None for i in doc_ids)
    flat = np.concatenate(tokens).astype(np.uint32) if tokens else np.zeros(0, np.uint32)
    width = 2 if not len(flat) or flat.max() < 1 << 16 else 4
    bounds = EliasFano.of(np.cumsum([0, *map(len, tokens)]))
    return _HEADER.pack(MAGIC, len(doc_ids), nulls, len(flat), width) + EliasFano.of(np.array(doc_ids[nulls:], np.int64)).to_bytes() + bounds.to_bytes() + flat.astype(f"<u{width}").tobytes()


class TokenFile:
    """The documents of one file's content."""

    def __init__(self, data: bytes | pa.Buffer):
        view = memoryview(data)
        magic, self.documents, self.nulls, count, width = _HEADER.unpack_from(view, 0)
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.ids, at = EliasFano.read(view, _HEADER.size)
        self.bounds, at = EliasFano.read(view, at)
        self.tokens = np.frombuffer(view[at : at + count * width], f"<u{width}")

    def __getitem__(self, k: int) -> np.ndarray:
        """Token ids of the document at place ``k``."""
        return self.tokens[self.bounds[k] : self.bounds[k + 1]]

    def doc_ids(self) -> list[int | None]:
        return [None] * self.nulls + self.ids.values().tolist()


def _store(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system and plain path of a folder on shared storage."""
    return pa.fs.FileSystem.from_uri("file://" + path.removeprefix("file:") if path.startswith("file:/") and not path.startswith("file://") else path)


def write_token_files(docs: DataFrame, make_encoder: Callable[[], Callable[[list[str]], list[Sequence[int]]]], end_id: int | None = None,
                      id_col: str = "doc_id", text_col: str = "text", file_tokens: int = 8_000_000) -> DataFrame:
    """Write the ids of every whole text in ascending ``id_col`` order; return the list of files.

    ``make_encoder`` is called once per task and returns a function from texts to
    their ids; ``end_id`` is appended to each. Null texts count as empty, null ids
    come first. The list has ``path``, ``part``, ``place``, ``documents``, ``tokens``
    and ``start``, the number of ids in all files before. Files go below the shared
    checkpoint folder under names of their own, and only those of finished tasks are
    listed, so a repeated task leaves nothing twice. An empty table lists no file.
    """
    folder = fresh_folder(docs.sparkSession, "tokens")
    ranges = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), text_bytes(docs, text_col) // 32_000_000 + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, place = make_encoder(), TaskContext.get().partitionId(), 0
        store, root = _store(folder)
        ids: list[int | None] = []
        tokens: list[np.ndarray] = []
        held = 0

        def save() -> pa.RecordBatch:
            path = f"part-{part:06d}-{place:04d}-{uuid.uuid4().hex}.tokens"
            with store.open_output_stream(f"{root}/{path}") as out:
                out.write(pack_file(ids, tokens))
            return pa.RecordBatch.from_pylist([{"path": f"{folder}/{path}", "part": part, "place": place, "documents": len(ids), "tokens": held}])

        for batch in batches:
            for k in range(0, len(batch), 64):
                piece = batch.slice(k, 64)
                for doc, found in zip(piece.column("id").to_pylist(), encode([t or "" for t in piece.column("text").to_pylist()])):
                    ids.append(doc)
                    tokens.append(np.append(found, [] if end_id is None else end_id).astype(np.uint32))
                    held += len(tokens[-1])
                if held >= file_tokens:
                    yield save()
                    ids, tokens, held, place = [], [], 0, place + 1
        if ids:
            yield save()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).repartitionByRange(ranges, "id").sortWithinPartitions("id")
    files = written(rows.mapInArrow(run, "path string, part long, place long, documents long, tokens long"), "token-files")
    before = Window.orderBy("part", "place").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document of the listed files: ``start`` (ids before it), ``n_tokens`` and
    ``ids_crc32`` (CRC-32 of its ids as little-endian unsigned 32-bit integers)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = _store(row["path"])
                with store.open_input_file(path) as data:
                    file = TokenFile(data.read_buffer())
                bounds = file.bounds.values()
                crc = [zlib.crc32(file.tokens[a:b].astype("<u4")) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.record_batch([pa.array(file.doc_ids(), pa.int64()), pa.array(bounds[:-1] + row["start"]), pa.array(np.diff(bounds)), pa.array(crc, pa.int64())], names=["id", "start", "n_tokens", "ids_crc32"])

    spread = max(1, files.sparkSession.sparkContext.defaultParallelism * 4)
    return files.select("path", "start").repartition(spread).mapInArrow(run, "id long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", id_col)


class WordwiseEncoder:
    """A tokenizers vocabulary behind a memory of the pieces between spaces.

    Byte-level vocabularies never join what lies on either side of a space that
    follows or precedes another character than white space, so such pieces are
    encoded once each; other texts go to the library whole. New pieces go there end
    to end: each begins with its only space, so the ids whose entries begin with one
    tell where the pieces part. Pieces without a word right after the space go there
    one by one, since an entry of white space could reach into their neighbours.
    """

    def __init__(self, vocabulary: str, remembered: int = 1_000_000):
        from tokenizers import Tokenizer

        self.library, self.remembered = Tokenizer.from_str(vocabulary), remembered
        self.library.encode_special_tokens = True
        entries = self.library.get_vocab()
        self.begins = np.zeros(max(entries.values()) + 1, bool)
        self.begins[[i for entry, i in entries.items() if entry.startswith("\u0120")]] = True
        self.memory: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: Collection[str]) -> None:
        later = [piece for piece in pieces if piece[0] == " " and piece[1:2].strip()]
        alone = list(set(pieces).difference(later))
        self.memory.update(zip(alone, (ids.tobytes() for ids in self._whole(alone))))
        if later:
            ids = self._whole(["".join(later)])[0]
            packed, cuts = ids.tobytes(), [*(np.flatnonzero(self.begins[ids]) * 4).tolist(), len(ids) * 4]
            self.memory.update((piece, packed[a:b]) for piece, a, b in zip(later, cuts[:-1], cuts[1:], strict=True))

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        from .byte_bpe import between_spaces, pieces_of

        cut = [None if between_spaces(text) else pieces_of(text) for text in texts]
        pieces = set().union(*filter(None, cut))
        new = pieces.difference(self.memory)
        if len(self.memory) + len(new) > self.remembered:
            self.memory.clear()
            new = pieces
        self._learn(new)
        known = self.memory.__getitem__
        whole = iter(self._whole([text for text, pieces in zip(texts, cut) if pieces is None]))
        return [next(whole) if pieces is None else np.frombuffer(b"".join(map(known, pieces)), np.uint32) for pieces in cut]


_encoders: dict[str, WordwiseEncoder] = {}


def wordwise_encoder(vocabulary_path: str) -> Callable[[], WordwiseEncoder]:
    """For ``make_encoder``: reads a vocabulary file here; each worker builds its encoder once."""
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    key = f"{zlib.crc32(vocabulary.encode())}-{len(vocabulary)}"

    def make() -> WordwiseEncoder:
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = WordwiseEncoder(vocabulary)
        return _encoders[key]

    return make
