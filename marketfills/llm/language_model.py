"""Stupid-backoff scores of documents against the rest of their collection.

Counts of words and word n-grams over all documents form one table, spread by the
hash of the n-gram and joined to the n-grams of every document. A document's own
counts are taken off, so its text does not vouch for itself: a word scores its
longest n-gram that other documents hold, and each shorter one costs a factor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .gramcounts import join_counts
from .shared import table_of
from .textgrams import ngram_hashes, word_hashes

SCORES = "id long, n_words long, n_seen long, log_score double"
#: Stands for every word at once, so the join also returns the collection's size.
_ANY = np.uint64(2**64 - 1)
#: 60 bits of a hash are sent. Among 10^13 n-grams, one in 100,000 then shares another's count.
_SENT = np.uint64(2**64 - 16)


def backoff_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = 2, backoff: float = 0.4) -> DataFrame:
    """Per document: ``n_words``, ``n_seen`` (words scored by an n-gram of full order)
    and ``log_score``, the sum of natural logarithms of the words' scores.

    A word that no other document holds counts as seen half a time. Null, empty and
    blank texts have no words and a sum of 0; repeated documents count as other
    documents. An empty table gives an empty result.
    """

    def grams(texts: pa.ChunkedArray) -> list[tuple[np.ndarray, np.ndarray]]:
        words, at = word_hashes(texts, lower=True)
        return [(hashes & _SENT, starts) for hashes, starts in (ngram_hashes(words, at, n) for n in range(1, order + 1))]

    def count(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        by_order = grams(texts)
        found, counts = np.unique(np.concatenate([g for g, _ in by_order]), return_counts=True)
        return np.append(found, _ANY), np.append(counts, len(by_order[0][0]))

    def others(own: np.ndarray, found: np.ndarray, totals: np.ndarray) -> np.ndarray:
        distinct, place, counts = np.unique(own, return_inverse=True, return_counts=True)
        return (totals[np.searchsorted(found, distinct)].astype(np.int64) - counts)[place]

    def finish(chunk: pa.Table, found: np.ndarray, totals: np.ndarray) -> pa.Table:
        by_order = grams(chunk.column("text"))
        rows = []
        for k in range(len(chunk)):
            held = [others(g[at[k] : at[k + 1]], found, totals) for g, at in by_order]
            n = len(held[0])
            size = max(1, int(totals[-1]) - n)
            score = np.maximum(held[0], 0.5) / size
            seen = 0
            for m in range(1, order):
                if n <= m:
                    break
                longer, context = held[m], held[m - 1][: n - m]
                hit = longer > 0
                score[m:] = np.where(hit, longer / np.maximum(context, 1), backoff * score[m:])
                seen = int(hit.sum()) if m == order - 1 else 0
            rows.append((n, seen, float(np.log(score).sum())))
        n, seen, score = zip(*rows)
        return table_of(SCORES, id=chunk.column("id"), n_words=n, n_seen=seen, log_score=score)

    ids = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return join_counts(ids, "id", "text", count, finish, SCORES, grams_per_word=order).withColumnRenamed("id", id_col)
