"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept and writes its result to the shared
folder, so a lost executor never sends the job back further than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from safra.llm.language import drop_unknown_language
from safra.llm.mixing import mix
from safra.llm.packing import training_sequences
from safra.llm.pii import redact_documents
from safra.llm.similarity import drop_near_duplicates
from safra.llm.storage import saved


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told."""
    return drop_unknown_language(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return drop_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without emails, addresses and numbers of persons."""
    return redact_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of each source as often as its weight asks for."""
    return mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequences of at most 2048 tokens, as 16-bit ids, with the documents in each."""
    return training_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), id_bytes=2)


STAGES = [
    ("language", identify_language),
    ("near duplicates", remove_near_duplicates),
    ("personal data", redact_personal_data),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
