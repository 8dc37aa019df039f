"""Prepare a training corpus: grade, keep known languages, drop near copies, pack.

Every stage takes ``(spark, docs, sf_dir)``; its result is written as Parquet and read again
as the next stage's ``docs``.  ``sf_dir`` holds the tables that stages learn from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstage.llm.language_id import identify_languages
from shopstage.llm.packing import pack_texts
from shopstage.llm.quality import grade_texts
from shopstage.llm.queries import rated_grades, table, tokenizer_file
from shopstage.llm.set_join import near_duplicates
from shopstage.session import stored

#: Least chance of being a good text.
GOOD_CHANCE = 0.35
#: Least probability of the predicted language.
LANGUAGE_SCORE = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier takes for good ones."""
    grades = grade_texts(docs, rated_grades(table(spark, sf_dir, "labels")), top=2, whole_rows=True)
    return grades.where(F.col("top_chance") >= GOOD_CHANCE).select("row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised."""
    found = identify_languages(docs, F.lit(True), whole_rows=True)
    return found.where((F.col("lang_pred") != "und") & (F.col("score") >= LANGUAGE_SCORE)).select("row.*")


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences, with their token ids."""
    return pack_texts(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [("quality", keep_good), ("language", keep_known_languages), ("near copies", keep_one_of_copies), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns what the last one gives."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
