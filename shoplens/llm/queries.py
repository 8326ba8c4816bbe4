"""Reports of the corpus operators over stored tables, one row per document, page or conversation.

Each takes the session and the folder that holds ``documents.parquet``, ``benchmark.parquet``,
``labels.parquet`` and ``pages.parquet``, and covers every row and every whole text.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    bpe, chat, decontamination, filter_audit, jaccard, ngram_model, packing, phrases, quality, suffixes, toxicity, warc, wrappers,
)
from shoplens.llm.tables import kept
from shoplens.sources.storage import shared_work_dir


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def fold(of: int) -> Column:
    """A document's fold: the checksum of its id, written as text, modulo ``of``. NULL ids have no fold."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(of))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose sets of 4-word shingles are 85 % alike: doc_id, n_shingles, component_id, n_links."""
    return jaccard.similar_documents(_read(spark, folder, "documents"), n=4, percent=85)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that belong to a 10-word benchmark window, and the items they come from."""
    found = decontamination.contamination(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learnt from the labels of two folds of three."""
    docs, held_out = _read(spark, folder, "documents"), F.coalesce(fold(3) == 1, F.lit(False))
    model = toxicity.fit(docs, _read(spark, folder, "labels"), ~held_out)
    rows = docs.select("doc_id", held_out.alias("held_out"), toxicity.scorer(model)(F.col("text").cast("string")).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page and its length in characters."""
    return wrappers.extract(_read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document under word counts and under the interpolated model, both learnt
    from nine folds of ten."""
    scores = ngram_model.text_scores(_read(spark, folder, "documents"), F.coalesce(fold(10) != 0, F.lit(True)))
    return scores.select(
        "doc_id", (~F.col("learnt_from")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document, and whether the fixed rules and its likeness to trusted text keep it."""
    return quality.quality(_read(spark, folder, "documents"), _read(spark, folder, "labels"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without 200-byte strings that the corpus repeats."""
    return suffixes.repeated_strings(_read(spark, folder, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages as compressed WARC files below the shared folder, and reads the records back."""
    path = f"{shared_work_dir(spark)}/web-archive-{uuid.uuid4().hex}"
    warc.write_archives(_read(spark, folder, "pages"), path)
    return warc.read_archives(spark, path, payloads=False)


def length_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batches of documents of similar length for training, with the tokenizer that TOKENIZER_DIR holds."""
    return packing.packed_documents(_read(spark, folder, "documents"))


def chat_texts(messages: DataFrame) -> DataFrame:
    """What each conversation of ``messages`` (conv_id, turn, role, text) holds when its training text is read back."""
    return chat.digest(chat.conversations(chat.threads_as_trees(messages)))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of each document under the byte-level tokenizer that TOKENIZER_DIR holds, and the text they give back."""
    # Stored in between, so that no task keeps an encoder and a decoder in memory at once.
    ids = kept(_read(spark, folder, "documents").select("doc_id", bpe.encoded(F.col("text")).alias("ids")))
    return ids.select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decoded(F.col("ids")).cast("binary"), 256).alias("decoded_sha256"),
    )


def phrases_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of two or three words per language whose words belong together most."""
    return phrases.collocations(_read(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters keep and remove, per language, at each step of every order."""
    return filter_audit.interactions(_read(spark, folder, "documents"), _read(spark, folder, "labels"))
