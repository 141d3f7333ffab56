"""The operators applied to the tables of a data folder, each as ``(spark, data_dir)``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodweave.llm import languages, main_text
from moodweave.llm.common import is_held_out, read_table
from moodweave.llm.decontamination import contamination
from moodweave.llm.packing import pack_texts
from moodweave.llm.pseudonyms import pseudonymise
from moodweave.llm.similar_texts import similar_texts
from moodweave.llm.similar_vectors import similar_vectors
from moodweave.llm.token_counts import token_counts, word_end_pieces
from moodweave.llm.token_files import read_token_files, write_token_files
from moodweave.llm.toxicity import toxicity
from moodweave.session import scratch_path

#: Documents that score at least this much count as toxic.
TOXIC_FROM = 0.7


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity(docs, read_table(spark, data_dir, "labels"), ~is_held_out(F.col("doc_id")), "score")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the pieces of every document lie in sequences of at most 2048 tokens."""
    docs = read_table(spark, data_dir, "documents")
    pieces = pack_texts(docs, tokenizer_path("byte_bpe_50k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of word pieces of every document, for budgets and sampling weights."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts(docs, word_end_pieces(tokenizer_path("word_bpe_49k.json"))).select("doc_id", "n_tokens")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens start and end, read back from newly written token files."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def pseudonym_key() -> bytes:
    """The key in ``PSEUDONYM_KEY``; without it a new one, which links values within one run only."""
    return os.environ["PSEUDONYM_KEY"].encode() if os.environ.get("PSEUDONYM_KEY") else secrets.token_bytes(32)


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with pseudonyms in place of personal values, and how many there are."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, pseudonym_key(), count="n_replaced")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document, learnt from documents that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = languages.learn(docs.where(~is_held_out(F.col("doc_id"))))
    found = languages.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                        F.col("languages.lang").alias("lang_pred"), F.col("languages.score").alias("score"),
                        F.col("languages.mixture").alias("mixture"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands word for word in a benchmark text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination(docs, read_table(spark, data_dir, "benchmark"), output="c")
    return found.select("doc_id", "c.n_words", "c.n_hit", F.size("c.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("c.items", ","), 256).alias("items_sha256"),
                        (F.col("c.n_hit") > 0).alias("contaminated"), "c.longest")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    found = main_text.main_text(pages, main_text.learn(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near duplicates of every embedding among those of its label."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"), least=0.93)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of documents that share nine tenths of their three-word shingles with a neighbour."""
    found = similar_texts(read_table(spark, data_dir, "documents"), width=3, percent=90)
    return found.select("doc_id", "n_shingles", "component_id")
