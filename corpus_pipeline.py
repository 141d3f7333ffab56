"""From raw documents to packed training sequences.

Toxic documents go, one document of each group of similar ones stays,
documents with benchmark passages go, personal values become pseudonyms, and
what is left is tokenised and packed.  Every stage is written before the next
one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodweave.llm.common import read_table, stored
from moodweave.llm.decontamination import contamination
from moodweave.llm.packing import pack_texts
from moodweave.llm.pseudonyms import pseudonymise
from moodweave.llm.queries import TOXIC_FROM, pseudonym_key, tokenizer_path
from moodweave.llm.similar_texts import drop_similar
from moodweave.llm.toxicity import toxicity


def _free_name(docs: DataFrame, name: str) -> str:
    while name in docs.columns:
        name = "_" + name
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    score = _free_name(docs, "toxicity")
    return toxicity(docs, read_table(spark, data_dir, "labels"), output=score).where(f"{score} < {TOXIC_FROM}").drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_similar(docs, width=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    found = _free_name(docs, "contamination")
    return contamination(docs, read_table(spark, data_dir, "benchmark"), output=found).where(f"{found}.n_hit = 0").drop(found)


def hide_personal_values(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pseudonymise(docs, pseudonym_key())


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents, with their token ids and their places in the sequences."""
    return pack_texts(docs, tokenizer_path("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pseudonyms", hide_personal_values),
    ("packing", pack_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the table ``documents``; each result but the last is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
