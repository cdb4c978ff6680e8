"""One ``(spark, data_dir)`` function per operator over its whole table.

Each applies an operator of this subpackage with production parameters and
reduces its output to one comparable row per document or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .byte_bpe import decode_ids, encode_texts
from .cover_tree import cosine_links
from .graph_search import nearest_neighbours
from .hilbert_shards import hilbert_shards
from .language_model import backoff_scores
from .line_quality import LineModel, good_probability, train_quality
from .mixing import mix_to_weights
from .near_duplicates import near_duplicate_classes
from .phrases import collocations
from .piece_bpe import decode_pieces, encode_pieces
from .token_files import read_token_files, wordwise_encoder, write_token_files
from .shared import written
from .toxicity import Lexicon, toxic_probability, train_toxicity
from .whitening import fit_whitening, identity_error, on_grid, whiten

#: From this probability on, a document counts as toxic, or as good.
THRESHOLD = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    mix = mix_to_weights(_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = decode_ids(encode_texts(_table(spark, data_dir, "documents"), path), path)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near copies."""
    return near_duplicate_classes(_table(spark, data_dir, "documents"))


def _fold(doc_id: Column, folds: int) -> Column:
    """One of ``folds`` parts that a document belongs to, from the CRC-32 of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def toxicity_model(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Learned from the labels outside the held-out quarter."""
    return train_toxicity(docs, labels, lambda doc_id: _fold(doc_id, 4) != 2)


def quality_model(docs: DataFrame, labels: DataFrame) -> LineModel:
    """Learned from the labels outside the held-out fifth."""
    return train_quality(docs, labels, lambda doc_id: _fold(doc_id, 5) != 0)


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic, and the decision."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity_model(docs, _table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", (_fold(F.col("doc_id"), 4) == 2).alias("held_out"), toxic_probability(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being good, and the decision."""
    docs = _table(spark, data_dir, "documents")
    model = quality_model(docs, _table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", (_fold(F.col("doc_id"), 5) == 0).alias("held_out"), good_probability(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def score_document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document's words are, given all other documents."""
    scores = backoff_scores(_table(spark, data_dir, "documents"), order=3)
    return scores.withColumn("mean_log_score", F.col("log_score") / F.greatest("n_words", F.lit(1)))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 24 shards of equal row counts along source, language and size."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "lang", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = hilbert_shards(docs, "doc_id", ["source", "lang", "size"], shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def write_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place and checksum, read back from the token files written for all."""
    files = write_token_files(_table(spark, data_dir, "documents"), wordwise_encoder(tokenizer_file("byte_bpe_50k.json")), end_id=2)
    return read_token_files(files)


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's links at a cosine of 0.9 or more, and its class."""
    return cosine_links(_table(spark, data_dir, "embeddings"))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors found for every fiftieth one."""
    return nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def encode_document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    path = tokenizer_file("piece_bpe_32k.model")
    coded = decode_pieces(encode_pieces(_table(spark, data_dir, "documents"), path), path)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language."""
    return collocations(_table(spark, data_dir, "documents"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's first 32 whitened components, one row each, with checks of the whole fit."""
    points = on_grid(_table(spark, data_dir, "embeddings"), "vec_id", "embedding", steps=64, offset=1_000_000)
    model = fit_whitening(points)
    rows = written(whiten(points, model, components=32), "whitened")
    explained = F.lit(model.explained).cast("array<double>")
    return rows.select(F.col("id").alias("vec_id"), "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(identity_error(rows)).alias("identity_error"))
