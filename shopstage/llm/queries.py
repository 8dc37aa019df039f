"""Runnable jobs over a folder of Parquet tables: ``documents``, ``embeddings``, ``pages``,
``benchmark`` and ``labels``.  Tokenizer files are taken from ``tokenizer_dir``, by default the folder in
the environment variable TOKENIZER_DIR."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstage.llm.backoff_scores import backoff_scores
from shopstage.llm.chat import format_turns, read_conversations, text_parts
from shopstage.llm.language_id import identify_languages
from shopstage.llm.leaks import find_leaks
from shopstage.llm.packing import pack_texts
from shopstage.llm.piece_encoding import encode_pieces
from shopstage.llm.quality import grade_texts
from shopstage.llm.set_join import near_duplicates
from shopstage.llm.vector_links import similar_vectors
from shopstage.llm.vector_search import top_matches
from shopstage.llm.web_archive import derive_records, page_responses


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stupid-backoff score of every document against the whole corpus."""
    return backoff_scores(table(spark, data_dir, "documents"))


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.9 or more."""
    return similar_vectors(table(spark, data_dir, "embeddings"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return near_duplicates(table(spark, data_dir, "documents"), shingle_words=4)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in training sequences of 1024 tokens."""
    return pack_texts(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), keep_ids=False)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    encoded = encode_pieces(table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of conversations read back from their formatted text, for plain-text ``turns``."""
    return read_conversations(format_turns(text_parts(turns)))


def page_derivatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata and plain-text records derived from the response of every page."""
    return derive_records(page_responses(table(spark, data_dir, "pages")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a third of the documents is held out of the learning."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    predicted = identify_languages(docs, ~held_out)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def rated_grades(labels: DataFrame) -> DataFrame:
    """Grades from labels: 0 for toxic texts, 1 for poor ones, 2 for good ones."""
    return labels.select("doc_id", F.expr("CASE WHEN toxic = 1 THEN 0 WHEN quality = 0 THEN 1 WHEN quality = 1 THEN 2 END").alias("grade"))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document and its chance to be a good one."""
    return grade_texts(table(spark, data_dir, "documents"), rated_grades(table(spark, data_dir, "labels")), top=2)


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best other vectors for every hundredth vector."""
    return top_matches(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document are in passages of ten words of benchmark items, and of which."""
    found = find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
