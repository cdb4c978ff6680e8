"""Text operators against brute force, round trips and odd rows. All texts are made up."""

import hashlib
import math
import os
import random
from collections import Counter
from itertools import product

import pytest
import tiktoken
from pyspark.sql import functions as F

from marketfills.llm import byte_bpe, hilbert_shards, jobs, language_model, line_quality, mixing, near_duplicates, toxicity

SCHEMA = "doc_id long, text string, source string, id string, chunk int, shard int"


def words(text):
    """Words apart at ASCII white space only, with A-Z lower-cased."""
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        lowered = lowered.replace(space, " ")
    return [w for w in lowered.split(" ") if w]


def odd_texts():
    """Copies, near copies, a shared passage, short, blank, null and very long texts."""
    r = random.Random(2)
    vocabulary = [f"w{k}é" for k in range(400)]
    body = lambda n: [r.choice(vocabulary) for _ in range(n)]
    passage, base = body(60), body(80)
    texts = [None, "", " \n\t", "one", "ONE", "one two", "a b c d", "a b c d", " ".join(body(30_000))]
    texts += [" ".join(passage + body(150)) for _ in range(12)]
    for k in range(25):
        near = list(base)
        near[r.randrange(80)] = f"edit{k}"
        texts.append(" ".join(near))
    texts += [" ".join(base)] * 6 + [" ".join(base[: 80 - k]) for k in range(5, 40, 5)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, (None, "a", "b", "a")[k % 4], "x", 1, 2) for k, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicate_classes_equal_all_pairs(docs, none):
    sets = {}
    for k, text in enumerate(odd_texts()):
        w = words(text)
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    component = {k: k for k in sets}
    for a, b in product(sets, sets):
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = {k: low if c == high else c for k, c in component.items()}
    got = near_duplicates.near_duplicate_classes(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {k: (len(sets[k]), component[k]) for k in sets}
    assert near_duplicates.near_duplicate_classes(none).count() == 0


def test_large_groups_of_almost_linking_copies(spark, monkeypatch):
    """Copies of one text with some words replaced: about half of the pairs reach the threshold."""
    monkeypatch.setattr(near_duplicates, "TILE", 40)
    r, base = random.Random(5), [f"w{k}" for k in range(60)]
    texts = [[w if r.random() > 0.025 * (k % 3) else f"x{r.random()}" for w in base] for k in range(250)]
    sets = [{tuple(t[i : i + 5]) for i in range(56)} for t in texts]
    component = list(range(250))
    for a, b in product(range(250), range(250)):
        if a < b and component[a] != component[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    table = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    got = {row.doc_id: row.component_id for row in near_duplicates.near_duplicate_classes(table).collect()}
    assert got == dict(enumerate(component)) and 3 < len(set(component)) < 200


def test_members_of_one_group_link_with_each_other(spark):
    """All three short texts share one rare shingle that no other group holds; only the last two are alike."""
    run = lambda letter, first=1: " ".join(f"{letter}{k}" for k in range(first, 6))
    texts = [f"{run('p')} {run('x')} ua", f"{run('p')} {run('y')} ub", f"{run('p')} {run('y')} uc"]
    texts += [" ".join([run("p", 2), run("yx"[k % 2]), *(f"own{k}_{i}" for i in range(40))]) for k in range(8)]
    table = spark.createDataFrame([(k, t) for k, t in enumerate(texts, 1)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_classes(table).collect()}
    assert got == {k: 2 if k == 3 else k for k in range(1, 12)}


def test_backoff_scores_equal_plain_counting(docs, none):
    texts = {k: words(t) for k, t in enumerate(odd_texts())}
    single, pairs = (Counter(g for w in texts.values() for g in grams(w)) for grams in (list, lambda w: list(zip(w, w[1:]))))
    total = sum(single.values())
    for row in language_model.backoff_scores(docs).collect():
        own = texts[row.doc_id]
        own_single, own_pairs, score = Counter(own), Counter(zip(own, own[1:])), 0.0
        for k, w in enumerate(own):
            pair = (own[k - 1], w)
            seen = pairs[pair] - own_pairs[pair] if k else 0
            alone = max(single[w] - own_single[w], 0.5) / max(1, total - len(own))
            score += math.log(seen / (single[pair[0]] - own_single[pair[0]]) if seen else alone * (0.4 if k else 1))
        assert row.n_words == len(own) and row.log_score == pytest.approx(score, abs=1e-6)
    assert language_model.backoff_scores(none).count() == 0


def test_likelihood_depends_on_more_than_neighbouring_pairs(spark, scratch):
    """The first two texts differ only in whether their three words stand together elsewhere."""
    texts = ["a b c", "d b e"] + ["a b c", "d b f", "g b e"] * 2 + ["q r"] * 2
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: (r.n_seen, r.log_score) for r in jobs.score_document_likelihood(spark, scratch).collect()}
    assert got[0] == (1, pytest.approx(math.log(2 / 25)))
    assert got[1] == (0, pytest.approx(math.log(2 / 25 * 0.4 * 2 / 7)))
    assert got[8][0] == 0


def test_mix_reaches_targets(spark, docs, none):
    assert mixing.mix_to_weights(none).count() == 0
    r = random.Random(4)
    rows = [(k, "w " * r.randint(0, 40), r.choice(["a", "b", "b", "b", None]), "", 0, 0) for k in range(3_000)]
    many = spark.createDataFrame(rows, SCHEMA)
    mix = mixing.mix_to_weights(many, leaf_rows=100)
    got = mix.collect()
    assert sorted(x.doc_id for x in got) == list(range(3_000)) and sorted(got) == sorted(mixing.mix_to_weights(many, leaf_rows=100).collect())
    assert all(0 <= x.copies <= 3 and x.taken == x.size * x.copies for x in got)
    taken, target, size = Counter(), {}, {}
    for x in got:
        taken[x.source] += x.taken
        target[x.source], size[x.source] = x.target, x.source_size
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 20 and target[s] <= 3 * size[s] for s in target)
    assert mixing.mix_to_weights(docs).count() == docs.count()


def test_targets_share_out_what_caps_cut(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 90), ("c", 100), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sources).collect()}
    assert got == {"a": pytest.approx(30), "b": pytest.approx(170 * 2 / 3), "c": pytest.approx(170 / 3), None: 0}


def test_bpe_equals_the_library_and_decodes(spark, docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = byte_bpe.read_ranks(path)
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks={t: k for k, t in enumerate(tokens)}, special_tokens={})
    codec, r = byte_bpe.Codec(tokens), random.Random(8)
    for _ in range(5_000):
        text = "".join(r.choice("ab 1\n\t  é漢😀\x85　'stre.,<|>") for _ in range(r.randint(0, 20)))
        assert codec.encode(text) == library.encode_ordinary(text), repr(text)
    texts = dict(enumerate(odd_texts()))
    for row in byte_bpe.decode_ids(byte_bpe.encode_texts(docs, path), path).collect():
        assert row.ids == library.encode_ordinary(texts[row.doc_id] or "")
        assert hashlib.md5(row.decoded).digest() == hashlib.md5((texts[row.doc_id] or "").encode()).digest()
    assert byte_bpe.encode_texts(none, path).count() == 0


def test_hilbert_curve_visits_neighbours():
    for dimensions, bits in ((2, 4), (3, 3)):
        cells = sorted(product(range(2**bits), repeat=dimensions), key=lambda c: hilbert_shards.curve_position(c, bits))
        assert all(sum(abs(x - y) for x, y in zip(a, b)) == 1 for a, b in zip(cells, cells[1:]))


def test_shards_are_even_and_gapless(docs, none):
    sized = docs.withColumn("size", F.length("text"))
    rows = hilbert_shards.hilbert_shards(sized, "doc_id", ["source", "size"], shards=7).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    assert len(rows) == docs.count() and all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert hilbert_shards.hilbert_shards(none, "doc_id", ["source", "chunk"], shards=7).count() == 0


def test_shards_part_texts_that_begin_alike(spark):
    rows = [(k, f"https://site.example/{k % 8}") for k in range(800)]
    table = spark.createDataFrame(rows, "doc_id long, source string")
    held = hilbert_shards.hilbert_shards(table, "doc_id", ["source", "doc_id"], shards=8, bits=3).groupBy("shard").agg(F.count_distinct("source").alias("n"))
    assert max(r.n for r in held.collect()) < 8


def labelled(spark, make, count=600):
    r = random.Random(5)
    rows = [(k, *make(r, k % 3 == 0)) for k in range(count)]
    return spark.createDataFrame([(k, text, "s", "", 0, 0) for k, text, _ in rows], SCHEMA), spark.createDataFrame([(k, y) for k, _, y in rows], "doc_id long, y int")


def held_out_errors(docs, labels, score):
    scored = docs.join(labels, "doc_id").where("doc_id % 4 = 0").select("y", (score >= 0.5).cast("int").alias("p")).collect()
    return sum(r.y != r.p for r in scored) / len(scored)


def test_toxicity_on_held_out_texts(spark, docs):
    def make(r, toxic):
        text = [r.choice(["river", "stone", "cloud", "garden", "window", "paper"]) for _ in range(r.randint(5, 80))]
        if toxic:
            text[r.randrange(len(text))] = r.choice(["blorgface", "Bl0rgface", "grumpfling"])
        return " ".join(text), int(toxic)

    texts, labels = labelled(spark, make)
    lexicon = toxicity.train_toxicity(texts, labels, lambda i: i % 4 != 0, label="y")
    assert held_out_errors(texts, labels, toxicity.toxic_probability(F.col("text"), lexicon)) < 0.02
    assert lexicon.score("a bl0rgfаce") > 0.5 > lexicon.score(None)
    lexicon.exceptions = ("blorgface lily",)
    lexicon.__dict__.pop("_automaton", None)
    assert lexicon.score("a blorgface lily") == lexicon.score("a white lily")
    assert docs.select(toxicity.toxic_probability(F.col("text"), lexicon).alias("p")).where("p between 0 and 1").count() == docs.count()


def test_quality_on_held_out_texts(spark, docs):
    def make(r, bad):
        line = lambda: " ".join(r.choice(["river", "stone", "cloud", "garden", "Window", "paper,"]) + "#%" * bad for _ in range(r.randint(3, 12)))
        return "\n".join(line() for _ in range(r.randint(1, 9))), int(not bad)

    texts, labels = labelled(spark, make)
    model = line_quality.train_quality(texts, labels, lambda i: i % 4 != 0, label="y")
    assert held_out_errors(texts, labels, line_quality.good_probability(F.col("text"), model)) < 0.02
    assert docs.select(line_quality.good_probability(F.col("text"), model).alias("p")).where("p between 0 and 1").count() == docs.count()


def test_quality_learns_from_late_lines(spark):
    """Bad texts differ from good ones only after their first 20,000 characters."""
    def make(r, bad):
        line = lambda mark: " ".join(r.choice(["river", "stone", "cloud", "garden"]) + mark for _ in range(150))
        return "\n".join([line("") for _ in range(26)] + [line("#%" * bad) for _ in range(60)]), int(not bad)

    texts, labels = labelled(spark, make, 60)
    model = line_quality.train_quality(texts, labels, lambda i: i % 4 != 0, label="y")
    assert held_out_errors(texts, labels, line_quality.good_probability(F.col("text"), model)) == 0
