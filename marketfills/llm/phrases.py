"""Collocations: phrases of two to four words that occur more often together than apart.

Every task counts its texts in burst tries over word ids. When they hold too much, whole
subtrees leave as sorted runs, cut for the partitions of the phrase space, where the
runs of all tasks are merged. A frequent first word is spread over all partitions,
since its second word counts too. Two passes keep the runs short. The first counts words and pairs. A longer
phrase can only be frequent if all its pairs are, so the second counts phrases whose
pairs are all marked in a bitmap of the frequent ones. The bitmap has a fixed size:
two pairs may share a mark, which costs a needless count but changes no result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .shared import text_bytes, written
from .textgrams import mix

#: Bits of the bitmap of frequent pairs (32 MB).
MARKS = 1 << 28
#: Entries of one hash container, and of all that a task holds, numbered words included.
FULL, HELD = 1 << 13, 1_500_000
#: Characters of text that are counted at once, and bytes of text for each partition of the merge.
BLOCK, PART_BYTES, LEAST_PARTS = 4_000_000, 12_000_000, 48

RUNS = "lang string, words int, part int, phrases binary, counts binary"
COUNTS = "lang string, words int, phrase string, n long"

_FOLD = bytearray(range(256))
_FOLD[65:91] = range(97, 123)
for _c in b".,;:!?\n\v\f\r":
    _FOLD[_c] = 10
_FOLD[9] = 32


class BurstTrie:
    """Counts of phrases given as a first and a second number packed into 64 bits.

    A hash container covers a range of phrases. When it is full it bursts into two,
    between first numbers while it has several and below one of them later on.
    """

    def __init__(self):
        self.bounds, self.containers = np.zeros(0, np.int64), [Counter()]

    def __len__(self) -> int:
        return sum(map(len, self.containers))

    def add(self, phrases: np.ndarray) -> None:
        place = np.searchsorted(self.bounds, phrases, side="right").astype(np.uint16 if len(self.bounds) < 65536 else np.int64)
        order = np.argsort(place, kind="stable")
        cuts = np.searchsorted(place[order], np.arange(1, len(self.containers)))
        for container, part in zip(self.containers, np.split(phrases[order], cuts)):
            container.update(part.tolist())
        if max(map(len, self.containers)) > FULL:
            self._burst()

    def _burst(self) -> None:
        bounds, containers = [], []
        for low, container in zip([None, *self.bounds.tolist()], self.containers):
            if len(container) <= FULL:
                bounds.append(low)
                containers.append(container)
                continue
            phrases, counts = _sorted(container)
            middle = phrases[FULL // 2 :: FULL // 2]
            first = middle >> 32 << 32
            cuts = np.unique(np.searchsorted(phrases, np.where(first > phrases[0], first, middle)))
            bounds += [low, *phrases[cuts].tolist()]
            containers += [Counter(dict(zip(p.tolist(), n.tolist()))) for p, n in zip(np.split(phrases, cuts), np.split(counts, cuts))]
        self.bounds, self.containers = np.array(bounds[1:], np.int64), containers

    def spill(self, left: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Empty the largest containers until at most ``left`` entries remain; returns their phrases, sorted, and counts."""
        held, spilled = len(self), {}
        for container in sorted(self.containers, key=len, reverse=True):
            if held <= left:
                break
            held -= len(container)
            spilled.update(container)
            container.clear()
        return _sorted(spilled)


def _sorted(container: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    phrases = np.fromiter(container, np.int64, len(container))
    order = np.argsort(phrases)
    return phrases[order], np.fromiter(container.values(), np.int64, len(container))[order]


class Numbers(dict):
    """Numbers its keys in the order in which they are first looked up."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash of two words, or of a phrase and the word after it, from their hashes."""
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


class _PhraseCounter:
    """Counts one language's phrases within a task: words and pairs, or, given the
    bitmap of frequent pairs, phrases of three and four words."""

    def __init__(self, lang: str, marks: np.ndarray | None, parts: int):
        self.lang, self.marks, self.parts = lang, marks, parts
        self._restart()

    def _restart(self) -> None:
        self.words, self.pairs, self.hashes = Numbers({b".": 0}), Numbers(), np.zeros(0, np.uint64)
        self.single, self.tries = Counter(), {k: BurstTrie() for k in ((2,) if self.marks is None else (3, 4))}

    def __len__(self) -> int:
        return len(self.words) + len(self.pairs) + sum(map(len, self.tries.values()))

    def add(self, texts: list[str]) -> None:
        folded = "\n".join(texts).encode().translate(bytes(_FOLD)).replace(b"\n", b" . ")
        found = pc.split_pattern(pa.array([folded], pa.large_binary()), b" ").flatten().dictionary_encode()
        distinct = [self.words[word] if word else -1 for word in found.dictionary.to_pylist()]
        ids = np.array(distinct, np.int64)[found.indices.to_numpy()]
        ids = ids[ids >= 0]
        self.hashes = np.concatenate([self.hashes, _hashes(list(islice(self.words, len(self.hashes), None)))])
        both = (ids[:-1] > 0) & (ids[1:] > 0)
        if self.marks is None:
            number, n = np.unique(ids[ids > 0], return_counts=True)
            self.single.update(dict(zip(number.tolist(), n.tolist())))
            self.tries[2].add((ids[:-1] << 32 | ids[1:])[both])
            return
        at = _joined(self.hashes[ids[:-1]], self.hashes[ids[1:]]) % np.uint64(MARKS)
        both &= (self.marks[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        pair = np.zeros(len(both), np.int64)
        pair[both] = np.fromiter(map(self.pairs.__getitem__, (ids[:-1] << 32 | ids[1:])[both].tolist()), np.int64, int(both.sum()))
        three = both[:-1] & both[1:]
        self.tries[3].add((pair[:-1] << 32 | ids[2:])[three])
        self.tries[4].add((pair[:-2] << 32 | pair[2:])[three[:-1] & three[1:]])

    def shrink(self) -> Iterator[pa.RecordBatch]:
        """Give up the largest subtrees, or everything once most entries are numbered words."""
        held = sum(map(len, self.tries.values()))
        yield from self._runs(held // 4) if 2 * held > len(self) else self.close()

    def close(self) -> Iterator[pa.RecordBatch]:
        """Everything counted so far. The numbers of words start anew."""
        yield from self._runs(0)
        if self.single:
            number, n = _sorted(self.single)
            yield self._run((number,), n)
            yield self._run((), np.array([n.sum()]))
        self._restart()

    def _runs(self, left: int) -> Iterator[pa.RecordBatch]:
        pairs = np.fromiter(self.pairs, np.int64, len(self.pairs))
        pair = lambda numbers: (pairs[numbers] >> 32, pairs[numbers] & 0xFFFFFFFF)
        for k, trie in self.tries.items():
            phrases, counts = trie.spill(left)
            first, second = phrases >> 32, phrases & 0xFFFFFFFF
            if len(phrases):
                yield self._run((first, second) if k == 2 else (*pair(first), second) if k == 3 else (*pair(first), *pair(second)), counts)

    def _run(self, words: tuple[np.ndarray, ...], counts: np.ndarray) -> pa.RecordBatch:
        """``RUNS`` of phrases given by their words' numbers; no words stand for an empty phrase."""
        part = (reduce(_joined, (self.hashes[w] for w in words)) if words else np.zeros(1, np.uint64)) % np.uint64(self.parts)
        order = np.argsort(part, kind="stable")
        held, begins = np.unique(part[order], return_index=True)
        known = pa.array(list(self.words), pa.binary())
        phrases = pc.binary_join_element_wise(*(known.take(pa.array(w[order])) for w in words), b" ") if words else pa.array([b""])
        lists = pa.ListArray.from_arrays(pa.array([*begins, len(order)], pa.int32()), phrases)
        n = len(held)
        return pa.record_batch([pa.repeat(pa.scalar(self.lang), n), pa.repeat(pa.scalar(len(words), pa.int32()), n), pa.array(held.astype(np.int32)),
                                pc.binary_join(lists, b"\n"), pa.array([c.tobytes() for c in np.split(counts[order], begins[1:])], pa.binary())],
                               names=["lang", "words", "part", "phrases", "counts"])


def _counted(texts: DataFrame, least: int, parts: int, marks: bytes | None = None) -> DataFrame:
    """``COUNTS`` of all texts, without phrases of fewer than ``least`` occurrences.

    An empty phrase of 0 words stands for the number of all words.
    """
    shared = texts.sparkSession.sparkContext.broadcast(marks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[str, _PhraseCounter] = {}
        bitmap = None if shared.value is None else np.frombuffer(shared.value, np.uint8)
        for lang, some in _blocks(batches):
            counters.setdefault(lang, _PhraseCounter(lang, bitmap, parts)).add(some)
            while sum(map(len, counters.values())) > HELD:
                yield from max(counters.values(), key=len).shrink()
        for counter in counters.values():
            yield from counter.close()

    def merge(runs: pa.Table) -> pa.Table:
        phrases = pc.split_pattern(runs.column("phrases").cast(pa.large_binary()), b"\n").combine_chunks().flatten()
        counts = np.frombuffer(b"".join(runs.column("counts").to_pylist()), np.int64)
        total = pa.table({"phrase": phrases, "n": counts}).group_by("phrase").aggregate([("n", "sum")])
        if runs.column("words")[0].as_py():
            total = total.filter(pc.greater_equal(total.column("n_sum"), least))
        same = lambda name: pa.repeat(runs.column(name)[0], len(total))
        return pa.table({"lang": same("lang"), "words": same("words"), "phrase": total.column("phrase").cast(pa.large_string()).cast(pa.string()), "n": total.column("n_sum")})

    return texts.mapInArrow(count, RUNS).groupBy("lang", "words", "part").applyInArrow(merge, COUNTS)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str]]]:
    """The texts by language, about ``BLOCK`` characters at a time."""
    for batch in batches:
        held, size = defaultdict(list), Counter()
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            held[lang].append(text)
            size[lang] += len(text)
            if size[lang] > BLOCK:
                yield lang, held.pop(lang)
                del size[lang]
        yield from held.items()


def _pair_marks(pairs: DataFrame) -> bytes:
    """The bitmap of ``pairs`` (column ``phrase``), at most ``MARKS`` bits."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [phrase.encode().split(b" ") for phrase in batch.column("phrase").to_pylist()]
            at = _joined(_hashes([w[0] for w in words]), _hashes([w[1] for w in words])) % np.uint64(MARKS)
            yield pa.record_batch([pa.array(at.astype(np.int64))], names=["at"])

    bits = np.zeros(MARKS // 8, np.uint8)
    at = F.col("at")
    blocks = pairs.select("phrase").mapInArrow(places, "at long").groupBy(F.bitmap_bucket_number(at + 1)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at + 1)))
    for block, held in blocks.toLocalIterator():
        bits[(block - 1) * 4096 : block * 4096] = np.frombuffer(held, np.uint8)
    return bits.tobytes()


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = 30, most: int = 2000, inside_percent: int = 80) -> DataFrame:
    """The ``most`` highest-scoring phrases of every language.

    Words are runs of anything but space and tab, with A-Z lower-cased; phrases do not
    cross ``.,;:!?`` or line breaks. A phrase of ``a >= least`` occurrences, cut into
    two parts of ``l`` and ``r`` occurrences, scores floor(2,000,000 a / (l + r)), at
    the cut where that is lowest (the first of equal ones). A phrase gives way to a
    longer one of ``least`` occurrences that holds it and occurs at least
    ``inside_percent`` % as often. Returns ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` (all words of the language) and ``score``; equal scores rank
    by ``a``, then phrase. A null language is ``und``; null and empty texts hold no
    words, and an empty table gives an empty result.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    parts = max(LEAST_PARTS, text_bytes(texts) // PART_BYTES)
    short = written(_counted(texts, least, parts), "short-phrases")
    long = _counted(texts, least, parts, _pair_marks(short.where("words = 2")))
    counts = written(short.union(long), "phrases")
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))

    part = lambda start, length: F.array_join(F.slice(F.split("phrase", " "), start, length), " ")
    known = lambda name, n: counts.where("words > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cut = cut.withColumns({"head": part(F.lit(1), F.col("k")), "tail": part(F.col("k") + 1, F.col("words") - F.col("k"))})
    cut = cut.join(known("head", "l"), ["lang", "head"]).join(known("tail", "r"), ["lang", "tail"])
    cut = cut.withColumn("score", F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 div (CAST(l AS DECIMAL(20, 0)) + r)"))
    scored = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("low"))

    longer = phrases.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    longer = longer.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    around = longer.select("lang", part(F.col("start"), F.col("size")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    big = lambda c: F.col(c).cast("decimal(20,0)")
    left = scored.join(around, ["lang", "phrase"], "left").where(F.col("around").isNull() | (100 * big("around") < inside_percent * big("a")))

    left = left.select("lang", "phrase", "a", "low.l", "low.r", "low.score")
    best = [F.desc("score"), F.desc("a"), "phrase"]
    some = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*best)
    left = left.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= most)
    left = left.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= most)
    words = counts.where("words = 0").select("lang", "n")
    return left.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
