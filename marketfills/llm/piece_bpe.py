"""SentencePiece encoding and decoding for models of the merge (BPE) type, by backtracking.

Merging always yields the one sequence of pieces in which every two neighbours, merged
again from single characters, come out as the same two pieces. So a word is read from
left to right with the longest piece that an Aho-Corasick automaton finds at each
place; a piece that does not agree with the one before gives way to its next shorter
prefix, and a place from which no piece leads on is marked, so that it is never tried
again.

No piece holds a space behind another character, so text falls into words that can be
encoded one by one and remembered. Runs of spaces are the only pieces that merge with
equal priority, after all others; they are encoded apart.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .byte_bpe import REMEMBERED, _shared_codec, _slices

SPACE = "▁"
#: Longer words are encoded each time they occur.
REMEMBERED_CHARS = 64


class PieceCodec:
    """Encodes text to ids and ids back to text, for one model."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        hidden = [model.is_control(k) or model.is_unknown(k) for k in ids]
        self.first, self.last, self.unknown = model.bos_id(), model.eos_id(), model.unk_id()
        self.pieces = [model.id_to_piece(k) for k in ids]
        self.bytes = [int(p[3:-1], 16) if model.is_byte(k) else -1 for k, p in enumerate(self.pieces)]
        self.scores = {p: model.get_score(k) for k, p in enumerate(self.pieces) if not hidden[k] and self.bytes[k] < 0}
        self.id_of = {p: k for k, p in enumerate(self.pieces) if p in self.scores}
        words = [p for p in self.scores if len(p) == 1 or p.strip(SPACE)]
        longer = [self.scores[p] for p in words if len(p) > 1]
        if len(set(longer)) < len(longer) or any(SPACE in p.lstrip(SPACE) for p in words):
            raise ValueError("pieces with equal scores or inner spaces cannot be encoded word by word")
        #: Pieces that merging can yield, each with the longest of them that begins it, or -1.
        self.shorter = {self.id_of[p]: -1 for p in words if self.merged(p) == [p]}
        for k in self.shorter:
            p = self.pieces[k]
            self.shorter[k] = next((j for n in range(len(p) - 1, 0, -1) if (j := self.id_of.get(p[:n], -1)) in self.shorter), -1)
        self._prepare()

    def _prepare(self) -> None:
        self.automaton = ahocorasick.Automaton()
        for k in self.shorter:
            self.automaton.add_word(self.pieces[k], k)
        self.automaton.make_automaton()
        known = re.escape("".join(p for p in self.scores if len(p) == 1))
        self.cut = re.compile(f"([^{known}])").split
        self.surface = [bytes([b]) if b >= 0 else p.replace(SPACE, " ").encode() if p in self.scores else b"" for p, b in zip(self.pieces, self.bytes)]
        self.surface[self.unknown] = " ⁇ ".encode()
        self.byte_ids = {b: k for k, b in enumerate(self.bytes) if b >= 0}
        self.longest_run = max(len(p) for p in self.scores if not p.strip(SPACE))
        self.size = [len(p) for p in self.pieces]
        self.agreeing: dict[int, bool] = {}
        self.memory: dict[str, bytes] = {}
        self.runs: dict[int, bytes] = {}

    def __getstate__(self):
        return {k: getattr(self, k) for k in ("first", "last", "unknown", "pieces", "bytes", "scores", "id_of", "shorter")}

    def __setstate__(self, state):
        self.__dict__ |= state
        self._prepare()

    def merged(self, text: str) -> list[str]:
        """``text`` merged from single characters: best score first, leftmost among equals."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            k = scores.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def agree(self, a: int, b: int) -> bool:
        """Whether merging the text of two pieces gives these two again."""
        found = self.agreeing[a * len(self.pieces) + b] = self.merged(self.pieces[a] + self.pieces[b]) == [self.pieces[a], self.pieces[b]]
        return found

    def backtrack(self, text: str) -> list[int]:
        """Ids of a text of known characters."""
        size, shorter, known, pieces, n = self.size, self.shorter, self.agreeing.get, len(self.pieces), len(text)
        longest = [-1] * (n + 1)
        for end, piece in self.automaton.iter(text):
            longest[end + 1 - size[piece]] = piece
        found, at, piece, before = [], 0, longest[0], -1
        failed = bytearray(n // 8 + 1)
        while at < n:
            while piece >= 0:
                end = at + size[piece]
                if not failed[end >> 3] >> (end & 7) & 1:
                    if before < 0 or (fits := known(before * pieces + piece)) or fits is None and self.agree(before, piece):
                        break
                piece = shorter[piece]
            if piece >= 0:
                found.append(piece)
                at, before, piece = end, piece, longest[end]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                last = found.pop()
                at, before, piece = at - size[last], found[-1] if found else -1, shorter[last]
        return found

    def _word(self, word: str) -> bytes:
        """Packed ids of a word with the space before it; unknown characters become their bytes."""
        ids = array("i")
        for k, part in enumerate(self.cut(SPACE + word)):
            ids.extend([self.byte_ids[b] for b in part.encode()] if k % 2 else self.backtrack(part))
        packed = ids.tobytes()
        if len(word) <= REMEMBERED_CHARS:
            if len(self.memory) >= REMEMBERED:
                self.memory.clear()
            self.memory[word] = packed
        return packed

    def _spaces(self, n: int) -> bytes:
        """Packed ids of a run of spaces. The leftmost piece grows first, up to the longest."""
        if n not in self.runs:
            whole, rest = divmod(n, self.longest_run)
            parts = [SPACE * self.longest_run] * whole + self.merged(SPACE * rest)
            self.runs[n] = array("i", [self.id_of[p] for p in parts]).tobytes()
        return self.runs[n]

    def packed(self, text: str) -> bytes:
        """All ids of ``text`` with begin and end ids, as 32-bit integers end to end."""
        out, run = [array("i", [self.first]).tobytes()], 0
        known, new, lone = self.memory.get, self._word, array("i", [self.id_of[SPACE]]).tobytes()
        for word in text.replace(SPACE, " ").split(" ") if text else ():
            if not word:
                run += 1
                continue
            ids = known(word) or new(word)
            if run:
                if ids.startswith(lone):
                    run, ids = run + 1, ids[4:]
                out.append(self._spaces(run))
                run = 0
            out.append(ids)
        if run:
            out.append(self._spaces(run))
        out.append(array("i", [self.last]).tobytes())
        return b"".join(out)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding puts first."""
        text = b"".join(map(self.surface.__getitem__, ids.tolist()))
        shown = next((k for k in ids.tolist() if self.surface[k]), -1)
        return text[self.pieces[shown].startswith(SPACE) if shown >= 0 else 0 :].decode()


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids`` (binary) of every whole text: its ids, begin and end ids
    included, as little-endian 32-bit integers, which ``numpy.frombuffer`` reads.

    Null and empty texts have the begin and end ids only. The model file is read here
    and sent to the tasks, which never open it.
    """
    return _mapped(docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")), model_path, "text", "ids", "binary", PieceCodec.packed).withColumnRenamed("id", id_col)


def decode_pieces(encoded: DataFrame, model_path: str, id_col: str = "doc_id") -> DataFrame:
    """``encoded`` with ``decoded`` (string): the text that its ``ids`` stand for; null ids give an empty one."""
    decode = lambda codec, ids: codec.decode(np.frombuffer(ids, "<i4"))
    held = encoded.select(F.col(id_col).alias("id"), F.coalesce("ids", F.lit(b"")).alias("ids"))
    return _mapped(held, model_path, "ids", "decoded", "string", decode).withColumnRenamed("id", id_col)


def _mapped(held: DataFrame, model_path: str, column: str, name: str, kind: str, function) -> DataFrame:
    """``held`` with a column ``name`` that ``function(codec, value)`` gives for ``column``; texts are left out."""
    codec = PieceCodec(model_path)
    key = xxhash.xxh3_64_hexdigest("\0".join(codec.pieces))
    shared = held.sparkSession.sparkContext.broadcast(codec)
    kept = [c for c in held.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _shared_codec(key, lambda: shared.value)
        for batch in batches:
            values = batch.column(column)
            for a, b in _slices(pa.compute.binary_length(values).to_pylist()):
                found = pa.array([function(codec, v) for v in values.slice(a, b - a).to_pylist()], pa.binary() if kind == "binary" else pa.string())
                yield pa.record_batch([*(batch.column(c).slice(a, b - a) for c in kept), found], names=[*kept, name])

    fields = ", ".join(f"{c} {held.schema[c].dataType.simpleString()}" for c in kept)
    return held.mapInArrow(run, f"{fields}, {name} {kind}")
