"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the rows its predecessor kept and is written as Parquet before the next one
starts, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import exact_dedup, language, packing, pseudonyms, simhash
from tidemark.session import run_dir


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` to the language of each text and drop documents in none.

    Those are null texts and texts without a letter. Name languages in ``keep_languages`` to choose some.
    """
    return language.keep_languages(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts, the one with the largest identifier; null texts equal empty ones."""
    return exact_dedup.drop_exact_copies(spark, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose three-word SimHash fingerprints link at three bits or fewer.

    It is the one with the smallest identifier. Texts without words have equal fingerprints.
    """
    return simhash.drop_near_copies(spark, docs, shingle=3, max_bits=3)


def replace_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format.

    The permutation key is read from ``TIDEMARK_PSEUDONYM_KEY``. Without it a random key is drawn, which
    nobody can use to recover the values and which links equal values within this run only. Null texts
    stay null.
    """
    return pseudonyms.pseudonymise_texts(docs, pseudonyms.permutation_key())


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the documents out in training sequences of 1,024 tokens; each row holds the ids of one piece."""
    return packing.pack(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("private data", replace_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = run_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
