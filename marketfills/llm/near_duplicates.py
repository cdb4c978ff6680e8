"""Near-duplicate documents: a grouped prefix join on word-shingle sets.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. All shingles are ordered from rare to common over the whole
collection. Two linked sets must then share one of the rarest shingles of each
(the prefix), and a shingle that occurs in one document only can match nothing,
so most documents leave with an empty prefix. Equal sets are one unit; units with
the same prefix and size form one group. Group pairs that share a prefix shingle
are filtered by size and position before members are expanded and verified
exactly.

Only links between classes matter for the result, so verification runs in two
passes. The first compares each group with the first group of every shared shingle,
which joins a large class through few pairs. The second takes the shingles whose
members are still in different classes and compares all of these, tile by tile: a task
gets two tiles of members, counts their common shingles exactly and returns only links
that join two classes, fewer than it has members. No candidate is left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import smallest_reachable
from .gramcounts import join_counts
from .shared import matrix_of, table_of, written
from .textgrams import ngram_hashes, word_hashes

SETS = "id long, n long, key_a long, key_b long, prefix array<long>, common array<long>, marks array<long>"
#: Bits of a set's bitmap, 64 to a number.
BITS = 512
#: Members of a shingle that one task compares with as many others.
TILE = 512


def _prefix_size(n: int, percent: int) -> int:
    return n - -(-n * percent // 100) + 1


def _bitmap(grams: np.ndarray) -> np.ndarray:
    """Per slot of the hash space, whether an odd number of shingles falls into it.

    Every slot in which two bitmaps differ stands for a shingle that only one set has.
    """
    odd = np.bincount((grams % np.uint64(BITS)).astype(np.int64), minlength=BITS) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def shingle_sets(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """Per document: ``n`` distinct shingles, a 128-bit key of the set, and, if the
    document can link at all, its prefix shingles that other documents hold too,
    and all shingles it shares."""

    def sets(texts: pa.ChunkedArray) -> list[np.ndarray]:
        grams, at = ngram_hashes(*word_hashes(texts, lower=True), words, whole_if_short=True)
        return [np.unique(grams[a:b]) for a, b in zip(at[:-1], at[1:])]

    def count(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(np.concatenate(sets(texts)), return_counts=True)

    def finish(chunk: pa.Table, grams: np.ndarray, holders: np.ndarray) -> pa.Table:
        rows = {name: [] for name in ("n", "key_a", "key_b", "prefix", "common", "marks")}
        for own in sets(chunk.column("text")):
            df = holders[np.searchsorted(grams, own)]
            order = np.lexsort((own, df))[: _prefix_size(len(own), percent)]
            places = np.flatnonzero(df[order] > 1)
            can_link = len(own) > 0 and len(places) > 0
            rows["n"].append(len(own))
            rows["key_a"].append(int(np.add.reduce(own, dtype=np.uint64).view(np.int64)))
            rows["key_b"].append(int(np.bitwise_xor.reduce(own * (own | np.uint64(1))).view(np.int64)) if len(own) else 0)
            rows["prefix"].append(own[order[places]].view(np.int64) if can_link else None)
            rows["common"].append(own[df > 1].view(np.int64) if can_link else None)
            rows["marks"].append(_bitmap(own) if can_link else None)
        return table_of(SETS, id=chunk.column("id"), **rows)

    return join_counts(docs, id_col, text_col, count, finish, SETS)


def _verified(pairs: DataFrame, units: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of unit ids whose sets reach the threshold, counted exactly."""
    side = lambda s: units.select(F.col("id").alias(s), F.col("n").alias(f"n_{s}"), F.col("common").alias(f"common_{s}"))
    both = pairs.select("a", "b").distinct().join(side("b"), "b").join(side("a"), "a")
    met = F.size(F.array_intersect("common_a", "common_b"))
    return both.where(100 * met >= percent * (F.col("n_a") + F.col("n_b") - met)).select("a", "b")


def _joining_links(open_: DataFrame, units: DataFrame, percent: int) -> DataFrame:
    """Links between the ``class``es among the ids of every ``gram``, which has ``members``."""
    tiles = F.ceil(F.col("members") / TILE).cast("int")
    own, other = F.pmod(F.xxhash64("id"), tiles).cast("int"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    dealt = open_.select("gram", "id", "class", own.alias("own"), tiles.alias("tiles")).select("*", other.alias("other"))
    dealt = dealt.select("gram", "id", "class", "own", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    dealt = dealt.join(units.select("id", "n", "marks", "common"), "id")

    def link(members: pa.Table) -> pa.Table:
        a, b = members.column("a")[0].as_py(), members.column("b")[0].as_py()
        own, ids, classes, n = (members.column(c).to_numpy() for c in ("own", "id", "class", "n"))
        x, y = np.flatnonzero(own == a), np.flatnonzero(own == b)
        bits = np.unpackbits(matrix_of(members.column("marks"), np.int64).view(np.uint8), axis=1).astype(np.float32)
        set_, sizes = bits.sum(1), n[x][:, None] + n[y]
        apart = set_[x][:, None] + set_[y] - 2 * bits[x] @ bits[y].T
        near = (classes[x][:, None] != classes[y]) & ((100 + percent) * (sizes - apart) >= 2 * percent * sizes)
        near &= 100 * np.minimum(n[x][:, None], n[y]) >= percent * np.maximum(n[x][:, None], n[y])
        i, j = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
        pairs = []
        if len(i):
            met = _common(members.column("common"), x[i], y[j])
            near, sizes = near[np.ix_(i, j)], sizes[np.ix_(i, j)]
            top = {c: c for c in classes.tolist()}
            for p, q in np.argwhere(near & (100 * met >= percent * (sizes - met))):
                p, q = x[i[p]], y[j[q]]
                roots = []
                for c in (classes[p], classes[q]):
                    while top[c] != c:
                        top[c] = c = top[top[c]]
                    roots.append(c)
                if roots[0] != roots[1]:
                    top[max(roots)] = min(roots)
                    pairs.append((ids[p], ids[q]))
        return table_of("a long, b long", a=[p for p, _ in pairs], b=[q for _, q in pairs])

    return dealt.groupBy("gram", "a", "b").applyInArrow(link, "a long, b long")


def _common(sets: pa.ChunkedArray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many shingles each of the sets ``x`` shares with each of ``y``."""
    both = np.concatenate([x, y])
    held = [sets[int(k)].values.to_numpy() for k in both]
    grams, place, holders = np.unique(np.concatenate(held), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(both)), [len(h) for h in held])
    column = np.cumsum(holders > 1) - 1
    shared = holders[place] > 1
    row, column = row[shared], column[place[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    met = np.zeros((len(x), len(y)), np.float64)
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [begin, begin + 4096]))
        held_by = np.zeros((len(both), 4096), np.float32)
        held_by[row[part], column[part] - begin] = 1
        met += held_by[: len(x)] @ held_by[len(x) :].T
    return met


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """Per document its shingle-set size and its class.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    Returns ``id_col`` (long), ``n_shingles``, and ``component_id``: the smallest
    id reachable over links, the document itself included. Texts of fewer than
    ``words`` words count their whole word sequence as one shingle; null, empty
    and blank texts have none and link with nothing. Ids are taken as unique; an
    empty table gives an empty result.
    """
    sets = written(shingle_sets(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), "id", "text", words, percent), "shingles")
    able = sets.where("prefix is not null")
    equal = able.groupBy("n", "key_a", "key_b").agg(F.min("id").alias("unit"))
    copies = able.select("id", "n", "key_a", "key_b").join(equal, ["n", "key_a", "key_b"]).select("id", "unit")
    alone = equal.select(F.col("unit").alias("id"))
    units = written(able.join(alone, "id", "left_semi").withColumn("group_key", F.xxhash64("n", "prefix")), "units")

    groups = units.groupBy("n", "group_key").agg(F.min("id").alias("group"), F.count("*").alias("members"))
    members = units.select("id", "n", "group_key").join(groups, ["n", "group_key"]).select("id", "group")
    heads = units.join(groups.select(F.col("group").alias("id"), "members"), "id")
    postings = written(heads.select(F.col("id").alias("group"), "n", "members", F.explode("prefix").alias("gram")), "postings")
    first = postings.groupBy("gram").agg(F.min(F.struct("group", "n")).alias("head"), F.sum("members").alias("held")).where("held > 1")
    similar = lambda x, y: 100 * F.least(x, y) >= percent * F.greatest(x, y)
    pairs = postings.join(first, "gram").where((F.col("group") > F.col("head.group")) & similar(F.col("n"), F.col("head.n")))
    pairs = pairs.select(F.col("head.group").alias("a"), F.col("group").alias("b")).union(members.where("id > `group`").select(F.col("group").alias("a"), F.col("id").alias("b")))
    links = written(_verified(pairs, units, percent), "links")

    classes = smallest_reachable(links, "a", "b")
    placed = members.join(classes, "id", "left").select("id", "group", F.coalesce("component_id", "id").alias("class"))
    spread = postings.join(first.select("gram"), "gram").join(placed, "group").select("gram", "id", "class")
    mixed = spread.groupBy("gram").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.count("*").alias("members"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("held")).where("low < high")
    mixed = mixed.groupBy("members", "held").agg(F.min("gram").alias("gram"))
    rest = _joining_links(spread.join(mixed, "gram"), units, percent)

    every = links.union(rest).union(copies.where("id <> unit").select("unit", "id"))
    classes = smallest_reachable(every, "a", "b")
    return sets.select("id", "n").join(classes, "id", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
