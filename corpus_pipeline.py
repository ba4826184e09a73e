"""Prepare a text corpus for training: filter, deduplicate, mask, mix and pack.

Each stage takes the documents that the stage before kept. All but the last
return the columns of `documents`; the last returns packed token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import mixing, neardup, packing, secret_scan, toxicity
from orderlens.llm.queries import tokenizer_file
from orderlens.llm.tables import read_table, store


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more. The model learns from the folder's labels."""
    model = toxicity.train(docs, read_table(spark, folder, "labels"))
    scored = toxicity.toxicity_scores(docs, model, score_col="_toxicity")
    return scored.where("_toxicity < 0.5").drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return neardup.one_per_class(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets by a placeholder; n_chars follows the new text."""
    masked = secret_scan.mask_secrets(docs)
    return masked.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), F.col("n_chars")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents so that no source, language or topic dominates."""
    # Documents travel as one column, so mixing cannot touch columns named like its own.
    mixed = mixing.mix_sources(docs.select("doc_id", "text", "source", "lang", F.struct("*").alias("_document")))
    return mixed.where("kept").select("_document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences, with the token ids of each piece."""
    return packing.pack(store(packing.token_pieces(docs, tokenizer_file()), "token-pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, storing the result of each for the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
