"""Prepare a corpus for training: filter, deduplicate, pseudonymise, mix and pack.

``run`` applies the stages to ``documents``.  Each stage gets what the stage before
it has written, keeps its columns (all but the last), and its decisions take effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm import mixing, ngram_join, packing, pii, queries, quality_rules
from pulsegrid.session import scratch_path
from pulsegrid.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = quality_rules.judge_documents(docs, queries.trusted_documents(spark, sf_dir))
    return judged.where("kept").select("document.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, with the smallest id."""
    return ngram_join.one_of_similar(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data."""
    done = pii.pseudonymise(docs.select("text", F.struct(*docs.columns).alias("document")), queries.PSEUDONYM_KEY)
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return done.select(*(new.get(c, F.col("document")[c]).alias(c) for c in docs.columns))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    taken = mixing.mix_sources(docs, whole=True).where("taken > 0").select("document", F.expr("taken div size").cast("int").alias("times"))
    return taken.withColumn("time", F.explode(F.sequence(F.lit(1), "times"))).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences by piece; the result of the pipeline."""
    return packing.pack_documents(docs, queries.tokenizer_file())


STAGES = [
    ("quality rules", keep_quality),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("personal data", replace_personal_data),
    ("source mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-{k}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
