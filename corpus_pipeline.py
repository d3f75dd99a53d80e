"""Prepare a text corpus for training: clean, identify, deduplicate, mix, encode.

Each stage is a function of (spark, docs, sf_dir). It works on everything its
predecessor kept, and its result is written to the shared folder and read
again before the next stage, so that a lost executor never costs more than
the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.llm import curriculum, language, line_rules, minhash, nbest
from grantlake.llm.pieces import tokenizer_file
from grantlake.sources.storage import job_dir
from grantlake.sources.tables import read_table


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are not running text, and documents that fail the quality rules."""
    kept = line_rules.judge_lines(docs).where("kept")
    return kept.withColumns({"text": F.col("clean_text"), "n_chars": F.char_length("clean_text").cast("long")}).select(docs.columns)


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach, and name it."""
    found = language.identify(docs, language.fit(docs)).where("accepted")
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return minhash.without_near_duplicates(docs).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source to its target weight, repeats as rows of their own, in training order."""
    return curriculum.in_training_order(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document, with the next best segmentations for sampling."""
    return nbest.segment_texts(docs, tokenizer_file(nbest.MODEL))


STAGES = [
    ("quality rules", clean_lines),
    ("language", known_languages),
    ("near duplicates", one_of_each),
    ("source mix", mix_sources),
    ("piece ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        folder = job_dir(spark, f"corpus-{number}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
