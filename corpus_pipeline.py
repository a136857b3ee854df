"""From raw documents to packed training sequences, one operator a stage.

Each stage takes the documents that the one before kept and returns documents with the same
columns; the last returns the packed pieces.  Between stages the table is written to the
folder of ``spark.checkpoint.dir`` and read again, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import mixing, packing, quality, simhash, substrings
from clickflow.llm.tables import read_corpus, saved
from clickflow.llm.tokens import default_tokenizer

MIX_SHARE = 0.8  # of the remaining tokens go into training


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the rule ensemble, learnt from the labels, rejects."""
    return quality.good_documents(docs, quality.learn(docs, read_corpus(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_of_each_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document already has."""
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return substrings.without_repeats(docs).select(
        *(new[c].alias(c) if c in new else F.col(f"row.`{c}`") for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents to the target weights of domains, languages and sources, each once."""
    return mixing.mix(docs, mixing.CORPUS_TREE, MIX_SHARE, epochs=1).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack what is left."""
    return packing.packed_documents(docs, default_tokenizer())


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate documents", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over the documents table."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
