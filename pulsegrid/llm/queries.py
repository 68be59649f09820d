"""Jobs of the corpus operators over the tables of a study or corpus folder.

Each takes (spark, root), where ``root`` holds the tables as ``<name>.parquet``,
covers the whole table and returns its result as a DataFrame.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm import (alignment, best_fit, language_id, mixing, ngram_join, packing, pii, quality_model,
                           quality_rules, token_counts, vector_search)
from pulsegrid.sources.tables import read_table

#: Key of the pseudonyms.  Without one of your own, each process makes up a key and forgets it:
#: its pseudonyms can't be undone, but don't match those of another run either.
PSEUDONYM_KEY = os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, n_shingles, component_id."""
    return ngram_join.similar_documents(read_table(spark, root, "documents"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that the training mix takes of every document."""
    return mixing.mix_sources(read_table(spark, root, "documents"))


def trusted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the documents that are labelled as good."""
    return read_table(spark, root, "labels").where("quality = 1").select("doc_id")


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    judged = quality_rules.judge_documents(read_table(spark, root, "documents"), trusted_documents(spark, root))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "ratio")


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents with pseudonyms instead of personal data."""
    return pii.pseudonymise(read_table(spark, root, "documents"), PSEUDONYM_KEY).select("doc_id", "text", "n_replaced")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A public tokenizer below the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def best_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector."""
    vectors = vector_search.whole_vectors(read_table(spark, root, "embeddings"))
    return vector_search.top_products(vectors, F.col("vec_id") % 100 == 0)


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    return quality_model.score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document."""
    return language_id.identify_languages(read_table(spark, root, "documents"))


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens that every context limit keeps and cuts."""
    return token_counts.token_counts(read_table(spark, root, "documents"), tokenizer_file())


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of at most 4,096 tokens, by piece."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file())


def fewest_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Whole documents in as few sequences of 4,096 tokens as possible, by piece."""
    return best_fit.pack_best_fit(read_table(spark, root, "documents"), tokenizer_file())


def aligned_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    return alignment.align_tokenizers(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                      tokenizer_file("piece_bpe_32k.model"))
