"""From raw documents to packed training sequences.

Each stage takes (spark, docs, source_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.common import stage
from skyledger.llm.mixing import mixed_documents, topic_words, with_topic
from skyledger.llm.packing import pack_documents
from skyledger.llm.quality import clean_documents
from skyledger.llm.queries import tokenizer_file
from skyledger.llm.simhash import without_near_duplicates


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Reject repetitive and depleted documents, and cut the lines that a source repeats across documents."""
    return clean_documents(docs, host="source")


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs, words=3, radius=3)


def source_mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Sample the documents to tempered shares of sources, languages and topics."""
    mixed = mixed_documents(with_topic(docs, topic_words(docs)))
    return mixed.filter("mix_sampled").select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), capacity=2048)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir`` and return the packed pieces."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
