"""Collocations against a plain count, pieces against the SentencePiece library. All texts are made up."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece

from marketfills.llm import phrases as P
from marketfills.llm.piece_bpe import PieceCodec, decode_pieces, encode_pieces


def plain_collocations(rows, least, most):
    counts, words, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            counts[lang].update(tuple(w[i : i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
    for lang, f in counts.items():
        held = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {q[i : i + k] for q, b in held.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if 100 * b >= 80 * f[q[i : i + k]]}
        ranked = []
        for p, a in held.items():
            if p not in inner:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, words[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    r = random.Random(4)
    words = ["Ab", "ab", "é", "É", "c.", "d,e", "f\tg", "h\n", "x\x00y", "i\x1fj", "New  York", "k!", "\xa0"]
    text = lambda: " ".join(r.choices(words, range(len(words), 0, -1), k=r.randint(0, 80)))
    return [(r.choice(["en", "de", None]), text()) for _ in range(200)] + [("en", None), ("fr", ""), ("en", "one two " * 5000)]


def test_collocations_equal_a_plain_count(spark, rows):
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, phrase int")
    assert sorted(map(tuple, P.collocations(docs, least=5, most=40).collect())) == plain_collocations(rows, 5, 40)
    assert P.collocations(docs.limit(0)).count() == 0


def test_runs_spilled_early_add_up(spark, rows, monkeypatch):
    """Tries that burst and spill at a few entries give the same runs in total."""
    totals = []
    for full, shrink in ((P.FULL, False), (3, True)):
        monkeypatch.setattr(P, "FULL", full)
        total = Counter()
        for marks in (None, np.full(P.MARKS // 8, 255, np.uint8)):
            counter, runs = P._PhraseCounter("en", marks, 7), []
            for _, text in rows:
                counter.add([text or ""])
                runs += counter.shrink() if shrink else ()
            for run in [*runs, *counter.close()]:
                for row in run.to_pylist():
                    total.update(dict(zip(((row["part"], p) for p in row["phrases"].split(b"\n")), np.frombuffer(row["counts"], np.int64).tolist())))
        totals.append(total)
    assert totals[0] == totals[1]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts(model):
    library, r = sentencepiece.SentencePieceProcessor(model_file=model), random.Random(2)
    parts = ["a", "the", " ", "  ", "\n", "\t", "1", "é", "ß", "漢", "\U0001F600", "▁", "\xa0", "\x00", "ab" * 3, "-----", "…", "<s>", "<0x41>", "⁇"]
    pieces = [library.id_to_piece(k).replace("▁", " ") for k in range(259, 32_000)]
    made = [" " * n + end for n in range(70) for end in ("", "a", "漢", "\U0001F600")]
    made += ["".join(r.choices(parts, k=r.randint(1, 40))) for _ in range(2_000)]
    return made + ["".join(r.choices(pieces, k=r.randint(1, 6))).strip() for _ in range(5_000)] + ["the quick" * 20_000, " " * 50_000]


def test_pieces_equal_the_library(model, texts):
    library, codec = sentencepiece.SentencePieceProcessor(model_file=model), PieceCodec(model)
    for text, ids in zip(texts, library.encode(texts, add_bos=True, add_eos=True)):
        found = np.frombuffer(codec.packed(text), "<i4")
        assert found.tolist() == ids
        assert codec.decode(found) == library.decode(ids)


def test_pieces_round_trip_in_tables(spark, model):
    rows = [(1, "The quick\nfox ", 0), (1, "The quick\nfox ", 0), (None, "x", 0), (2, None, 0), (3, "", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    back = decode_pieces(encode_pieces(table, model), model)
    assert sorted(((r.doc_id or 0, r.decoded) for r in back.collect())) == [(0, "x"), (1, "The quick\nfox "), (1, "The quick\nfox "), (2, ""), (3, "")]
    assert encode_pieces(table.limit(0), model).count() == 0
