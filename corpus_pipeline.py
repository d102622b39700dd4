"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the one before kept, and the
folder of the input tables. Stages are written out and read back one by one, so a
run that loses executors goes on from the last finished stage's table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.llm.common import read, stored
from scorebook.llm.decontamination import find_passages
from scorebook.llm.packing import pack, word_tokenizer
from scorebook.llm.personal_data import mask_personal_data
from scorebook.llm.quality_rules import add_statistics, judge
from scorebook.llm.similar_texts import keep_first


def reject_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows = docs.selectExpr("struct(*) AS document", "text", "lang", "source")
    return judge(stored(add_statistics(rows).drop("text"), "text-statistics")).where("kept").select("document.*")


def drop_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of copies and near copies."""
    return keep_first(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that benchmark passages do not contaminate."""
    rows = docs.selectExpr("struct(*) AS document", "text")
    return find_passages(rows, read(spark, sf_dir, "benchmark")).where("NOT contaminated").select("document.*")


def mask_private_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with personal data masked and their length brought up to date."""
    masked = mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked
    kind = dict(docs.dtypes)["n_chars"]
    return masked.selectExpr(*(f"CAST(length(text) AS {kind}) AS n_chars" if n == "n_chars" else f"`{n}`"
                               for n in docs.columns))


def pack_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents' token ids with their places in sequences of 2048."""
    return pack(docs, word_tokenizer())


STAGES = [
    ("quality rules", reject_poor_texts),
    ("similar texts", drop_similar_texts),
    ("benchmark passages", drop_benchmark_texts),
    ("personal data", mask_private_texts),
    ("packing", pack_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
