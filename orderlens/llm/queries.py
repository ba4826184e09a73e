"""One query per corpus operator, over the tables of a corpus folder.

Each takes a session and the folder that holds `documents`, `labels` and
`pages` as Parquet tables, and applies an operator to every row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (collocations, lexicon_fingerprint, main_text, merkle, mixing, neardup, packing, perplexity,
                           quality_model, secret_scan, slack_packing, toxicity, warc)
from orderlens.llm.tables import read_table, store
from orderlens.session import new_folder

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file(name: str = TOKENIZER) -> str:
    """A tokenizer used for packing, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page: page_id, url, text and n_chars."""
    return main_text.extract_main_text(read_table(spark, folder, "pages"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as a WARC record and report what reading the archives back gives."""
    archives = warc.write_archives(read_table(spark, folder, "pages"), new_folder(spark, "warc"))
    return warc.read_archives(archives).select(
        F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document into sequences of 2,048 tokens; ids_crc32 stands for a piece's token ids."""
    pieces = packing.token_pieces(read_table(spark, folder, "documents"), tokenizer_file())
    narrow = packing.store(pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                                         "part", "place"), "pieces")
    return packing.pack(narrow)


def perplexity_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the verdict of rules and language model for every document."""
    return perplexity.judge_documents(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    classes = neardup.near_duplicate_classes(read_table(spark, folder, "documents"))
    return classes.select("doc_id", "class_id", "class_size")


def lexicon_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and compare.

    The edited text has its last third replaced by as many characters from the
    start of the next document by descending id.
    """
    docs = read_table(spark, folder, "documents").select(
        F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    terms = lexicon_fingerprint.lexicon(docs)
    size = F.char_length("text")
    third = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), size - third), F.substring(F.col("next_text"), F.lit(1), third))
    rows = lexicon_fingerprint.with_next_text(docs).withColumn("edited", edited).withColumns(
        {"n_chars": size.cast("long"), "edited_sha256": F.sha2(F.encode("edited", "UTF-8"), 256)})
    kept = ["run", "place", "next_run", "next_place", "id", "n_chars", "edited_sha256"]
    prints = store(lexicon_fingerprint.fingerprint_texts(rows, kept, ["text", "edited"], terms), "fingerprints")
    # The next document's own fingerprint is finished already.
    following = prints.select(F.col("run").alias("following_run"), F.col("place").alias("following_place"),
                              F.col("text_print").alias("next_print"))
    prints = prints.join(following, F.col("next_run").eqNullSafe(F.col("following_run"))
                         & (F.col("next_place") == F.col("following_place")))
    own, changed = F.col("text_print"), F.col("edited_print")
    return prints.select(
        F.col("id").alias("doc_id"), "n_chars", "edited_sha256",
        lexicon_fingerprint.as_text(own).alias("fingerprint"),
        lexicon_fingerprint.as_text(changed).alias("edited_fingerprint"),
        lexicon_fingerprint.likeness(own, changed).alias("near_edited"),
        lexicon_fingerprint.likeness(own, F.col("next_print")).alias("near_next"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from training."""
    def held_out(id_col):
        return F.crc32(id_col.cast("string").cast("binary")) % 5 == 0

    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(docs, read_table(spark, folder, "labels"), lambda id_col: ~held_out(id_col))
    return _predictions(toxicity.toxicity_scores(docs, model), held_out)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a third of the ids is held out from training."""
    def held_out(id_col):
        return F.crc32(id_col.cast("string").cast("binary")) % 3 == 1

    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality_model.train(docs, read_table(spark, folder, "labels"), lambda id_col: ~held_out(id_col))
    return _predictions(quality_model.quality_scores(docs, model), held_out)


def _predictions(scored: DataFrame, held_out) -> DataFrame:
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def mixture_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability and outcome for every document under flattened source, language and topic shares."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "source", "lang", "topic", "tokens", "probability", "kept")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets: counts per pattern and all spans as kind:start:end."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])))

    base = F.filter("spans", lambda s: s["kind"] != "novel")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def windowed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document into windows of 1,024 tokens without padding; ids_crc32 stands for a piece's token ids."""
    pieces = slack_packing.token_pieces(read_table(spark, folder, "documents"), tokenizer_file(BYTE_TOKENIZER))
    packed = slack_packing.pack(store(pieces, "token-pieces"))
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def merkle_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle proof for every document, with a tree per language.

    To show that the proofs notice changes, every document whose id has a
    checksum divisible by 7 is presented with one character more than counted.
    """
    docs = read_table(spark, folder, "documents")

    def leaf(n_chars):
        return merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    rows = docs.select("doc_id", merkle.group_key(F.col("lang")).alias("tree"), leaf(F.col("n_chars")).alias("leaf"),
                       F.when(tampered, leaf(F.col("n_chars") + 1)).alias("changed"))
    return merkle.manifest(rows.withColumn("presented", F.coalesce("changed", "leaf")), "doc_id")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of two to four words in every language of the documents."""
    return collocations.collocations(read_table(spark, folder, "documents"))
