"""Embedding searches against all pairs, and token files read back. All rows are made up."""

import os
import random
import zlib
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketfills.llm import cover_tree, graph_search, token_files

ODD = [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7]


@pytest.fixture(scope="module")
def vectors():
    r = np.random.default_rng(3)
    far, centre = r.normal(size=(300, 8)), r.normal(size=8)
    near = centre + r.normal(size=(60, 8)) * r.uniform(0, 0.5, (60, 1))
    return np.concatenate([far, near, np.repeat(centre[None], 40, 0), far[:20] * 3])


@pytest.fixture(scope="module")
def table(spark, vectors):
    rows = [(k, v.tolist(), 1) for k, v in enumerate(vectors)] + [(1_000 + k, v, 2) for k, v in enumerate(ODD)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, links int")


def cosines(vectors):
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return units @ units.T


def test_links_equal_all_pairs(spark, table, vectors):
    linked = cosines(vectors) >= 0.9
    component = np.arange(len(vectors))
    for _ in range(len(vectors)):
        smaller = np.where(linked, component, len(vectors)).min(1)
        if (smaller == component).all():
            break
        component = smaller
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in cover_tree.cosine_links(table).collect()}
    expected = {k: (int(linked[k].sum()) - 1, int(component[k]), component[k] == k) for k in range(len(vectors))}
    assert got == expected | {1_000 + k: (0, 1_000 + k, True) for k in range(len(ODD))}
    assert cover_tree.cosine_links(table.limit(0)).count() == 0


def test_search_finds_nearest(table, vectors):
    score = cosines(vectors)
    got = {}
    for r in graph_search.nearest_neighbours(table, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for k in range(0, len(vectors), 10):
        best = sorted((i for i in range(len(vectors)) if i != k), key=lambda i: (-round(score[k, i], 12), i))[:5]
        hits += len(set(best) & {i for i, _ in got[k]})
        assert len(got[k]) == 5 and all(s == pytest.approx(score[k, i]) for i, s in got[k])
    assert hits >= 0.9 * 5 * len(got) and set(got) == set(range(0, len(vectors), 10))
    assert graph_search.nearest_neighbours(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert graph_search.nearest_neighbours(table.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2


def test_rising_sequences_come_back():
    r = np.random.default_rng(1)
    for count, top in ((0, 1), (1, 9), (2_000, 3), (3_000, 10**15), (900, 900)):
        values = np.sort(r.integers(-top, top + 1, count))
        packed = token_files.EliasFano.of(values)
        back, end = token_files.EliasFano.read(memoryview(packed.to_bytes()), 0)
        assert end == len(packed.to_bytes()) and (back.values() == values).all()
        assert all(back[k] == values[k] for k in range(0, count, 97))
    assert len(token_files.EliasFano.of(np.arange(0, 10**6, 100)).to_bytes()) < 10**4 * 1.3


def test_pieces_of_white_space_keep_their_own_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        encoder = token_files.WordwiseEncoder(file.read())
    pieces = [" \u00a0", " \u00a0\nd", " ", " a\n", " b", " \u00a0e", " c\u00a0"]
    for order in permutations(pieces, 3):
        encoder.memory.clear()
        encoder._learn(order)
        assert {p: np.frombuffer(ids, np.uint32).tolist() for p, ids in encoder.memory.items()} == {p: library.encode(p, add_special_tokens=False).ids for p in order}


def test_token_files_read_back(spark):
    path, r = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), random.Random(6)
    texts = [None, "", "<|endoftext|>", "a \n b", "word " * 5_000] + ["".join(r.choice("ab é\n 1.") for _ in range(r.randint(0, 90))) for _ in range(200)]
    docs = spark.createDataFrame([(7 * k - 300, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, part int").repartition(5)
    files = token_files.write_token_files(docs, token_files.wordwise_encoder(path), end_id=2, file_tokens=900)
    assert files.count() > 3
    library, start = Tokenizer.from_file(path), 0
    library.encode_special_tokens = True
    got = {x.doc_id: x for x in token_files.read_token_files(files).collect()}
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        row = got[7 * k - 300]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    empty = token_files.write_token_files(docs.limit(0), token_files.wordwise_encoder(path))
    assert token_files.read_token_files(empty).count() == 0


def test_scattered_vectors_open_few_nodes(monkeypatch):
    """In many dimensions hardly any node covers two vectors; the walk must not open them all."""
    r = np.random.default_rng(11)
    points = r.normal(size=(2_000, 24))
    points[1_000:1_050] = points[:50] + r.normal(size=(50, 24)) * 0.05
    a, b = (cover_tree.CoverTree(p / np.linalg.norm(p, axis=1, keepdims=True)) for p in (points[:1_000], points[1_000:]))
    opened, pairs = [0], cover_tree._pairs

    def counted(x, y, i, j):
        i, j = pairs(x, y, i, j)
        opened[0] += len(i)
        return i, j

    monkeypatch.setattr(cover_tree, "_pairs", counted)
    a0, a1, b0, b1 = cover_tree.linked_nodes(a, b, 0.9)
    assert ((a1 - a0) * (b1 - b0)).sum() == (a.points @ b.points.T >= 0.9).sum() >= 50
    assert opened[0] < 2_000
