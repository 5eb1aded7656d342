"""Jobs over the tables of a corpus folder: each reads ``<folder>/<table>.parquet`` and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dualclock.llm.bpe import ByteBpe
from dualclock.llm.fingerprints import edit_fingerprints
from dualclock.llm.language import LanguageId
from dualclock.llm.licenses import find_licenses
from dualclock.llm.mixing import mix_sources
from dualclock.llm.near_duplicates import near_duplicate_classes
from dualclock.llm.pages import extract_main_text
from dualclock.llm.personal_data import KINDS, personal_spans
from dualclock.llm.quality import document_quality
from dualclock.llm.repeats import remove_repeats
from dualclock.llm.resampling import resample
from dualclock.llm.shingle_join import linked_documents


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def default_ranks_path() -> str:
    """The 50k byte-level vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text and decode it again; returns the number of tokens and digests of the ids and of the decoded bytes."""
    bpe = ByteBpe(spark, default_ranks_path())
    encoded = read_documents(spark, folder).select("doc_id", bpe.encode_and_decode("text").alias("tokens"))
    return encoded.select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("tokens.data", 256).alias("decoded_sha256"),
    )


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document from models of the labelled documents that are not held out."""
    docs = read_documents(spark, folder)
    language = LanguageId(spark, docs.where(~held_out()))
    guess = docs.select("doc_id", held_out().alias("held_out"), language.predict("text").alias("guess"))
    return guess.select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), F.col("guess.score").alias("score"))


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cut every stretch of 13 or more words that an earlier document has; returns word counts and a digest of what is left."""
    cut = remove_repeats(read_documents(spark, folder))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document, named by the smallest id in it."""
    return near_duplicate_classes(read_documents(spark, folder))


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150 % of the corpus takes from each document, with sources weighing 3, 1, 2, 3, 1, 2, ..."""
    parts = mix_sources(read_documents(spark, folder))
    return parts.groupBy("doc_id", "size", "source_size", "target").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))


def page_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the strict patterns' spans, and all spans as text."""

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = read_documents(spark, folder).select("doc_id", personal_spans("text").alias("found"))
    found = found.withColumn("base", F.filter("found", lambda s: s["base"]))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("found").alias("spans"))


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is worth keeping."""
    return document_quality(read_documents(spark, folder))


def edit_fingerprint_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document before and after an edit, and how alike they are."""
    return edit_fingerprints(read_documents(spark, folder)).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )


def license_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and texts in every document, with how much of them is there and where."""
    return read_documents(spark, folder).select("doc_id", find_licenses("text").alias("licenses"))


def resample_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by its likeness to the benchmark texts, and rank the tenth that a weighted draw takes."""
    drawn = resample(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def shingle_links_job(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document under links between sets of three-word shingles that are 90 % alike."""
    return linked_documents(read_documents(spark, folder))
