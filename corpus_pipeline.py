"""From raw documents to token ids: filter, deduplicate, mix and encode.

``STAGES`` names the steps in order. Each takes the documents that the step before
left, read from files, and returns those that go on, with the columns of
``documents``; the last returns token ids. Ids may be null or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfills.llm.byte_bpe import encode_texts
from marketfills.llm.jobs import THRESHOLD, quality_model, tokenizer_file, toxicity_model
from marketfills.llm.line_quality import good_probability
from marketfills.llm.mixing import mix_to_weights
from marketfills.llm.near_duplicates import near_duplicate_classes
from marketfills.llm.shared import with_row_key, written
from marketfills.llm.toxicity import toxic_probability


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose lines look like good text."""
    model = quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(good_probability(F.col("text"), model) >= THRESHOLD)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity lexicon lets pass."""
    model = toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxic_probability(F.col("text"), model) < THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every class of near copies, one without an id only if none has one."""
    keyed = with_row_key(docs)
    texts = keyed.select("row_key", "row.text")
    classes = written(near_duplicate_classes(texts, "row_key").select("row_key", "component_id"), "classes")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = classes.join(keyed.select("row_key", "row.doc_id"), "row_key").groupBy("component_id").agg(F.min(rank)["row_key"].alias("row_key"))
    dropped = classes.join(kept, "row_key", "left_anti").select("row_key")
    return keyed.join(dropped, "row_key", "left_anti").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: up to three times, or not at all."""
    keyed = with_row_key(docs)
    mixed = mix_to_weights(keyed.select("row_key", "row.text", "row.source"), "row_key")
    copies = mixed.where("copies > 0").select("row_key", F.explode(F.sequence(F.lit(1), "copies")))
    return keyed.join(copies, "row_key").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    encoded = encode_texts(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
