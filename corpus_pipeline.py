"""From raw documents to training tokens: language, near copies, personal data, source weights, token ids.

Each stage takes the documents that the one before kept, with all their columns, and is stored before the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dualclock.llm.bpe import ByteBpe
from dualclock.llm.jobs import default_ranks_path, held_out, read_documents
from dualclock.llm.language import UNKNOWN, LanguageId
from dualclock.llm.mixing import mixed_documents
from dualclock.llm.near_duplicates import near_duplicate_classes
from dualclock.llm.personal_data import mask_personal_data
from dualclock.session import output_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: null texts and texts without letters.

    The language models learn from the labelled documents of the corpus folder.
    """
    language = LanguageId(spark, read_documents(spark, sf_dir).where(~held_out()))
    named = docs.select(F.struct(*docs.columns).alias("doc"), language.predict("text").alias("guess"))
    return named.where(F.col("guess.lang") != UNKNOWN).select("doc.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id. Documents without an id stay."""
    classes = near_duplicate_classes(docs)
    return docs.join(classes.where("class_id != doc_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mask_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return _with_length(docs.withColumn("text", mask_personal_data("text")))


def mix_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights: a document may be taken twice, once, in part or not at all."""
    return _with_length(mixed_documents(docs))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text of the mix."""
    ids = ByteBpe(spark, default_ranks_path()).encode("text")
    return docs.select("doc_id", "lang", "source", ids.alias("ids"))


def _with_length(docs: DataFrame) -> DataFrame:
    """Keep the length that the table carries true to the changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("personal_data", mask_documents),
    ("mix", mix_documents),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each stored as Parquet below the shared folder before the next reads it."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = output_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
