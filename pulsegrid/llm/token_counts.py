"""Token totals of a corpus for every context limit, from one exact histogram.

Documents are counted by their encoded length.  Sums over the histogram from its
long end then tell how many documents and tokens a limit cuts, without another look
at the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.llm.tokens import shared_encoder, text_runs

#: Lengths that are summed together first, so that no task holds the whole histogram.
SPAN = 1024


def token_lengths(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """(length) of every document in tokens; a null text has 0."""

    shared = shared_encoder(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared()
        for batch in batches:
            for _, texts in text_runs(batch, 0):
                yield pa.RecordBatch.from_arrays([pa.array(encoder.lengths(texts), pa.int64())], ["length"])

    return docs.select(F.col(text_col).cast("string")).mapInArrow(run, "length long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row for each length that occurs, read as a context limit.

    ``documents`` have this length; ``longer`` exceed it; ``total_tokens`` is the
    corpus total and ``kept_tokens`` what is left if every document is cut to
    ``context_limit``.  ``share_within`` is the share of documents that fit, so the
    smallest limit with a share of at least q is the q-quantile of the lengths.
    An empty corpus gives an empty table.
    """
    # Stored, as two branches read the counts and the texts should be encoded once.
    counts = (lengths.groupBy("length").agg(F.count(F.lit(1)).alias("documents"))
              .withColumn("span", F.floor(F.col("length") / SPAN)).checkpoint())
    spans = counts.groupBy("span").agg(F.sum("documents").alias("d"), F.sum(F.expr("documents * length")).alias("t"))
    after = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("span", F.coalesce(F.sum("d").over(after), F.lit(0)).alias("d_after"),
                         F.coalesce(F.sum("t").over(after), F.lit(0)).alias("t_after"),
                         F.sum("d").over(Window.partitionBy()).alias("all_documents"),
                         F.sum("t").over(Window.partitionBy()).alias("total_tokens"))
    above = Window.partitionBy("span").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.col("d_after") + F.coalesce(F.sum("documents").over(above), F.lit(0))
    their = F.col("t_after") + F.coalesce(F.sum(F.expr("documents * length")).over(above), F.lit(0))
    return (counts.join(spans, "span").withColumn("longer", longer).withColumn("their", their)
            .select(F.col("length").alias("context_limit"), "documents", "longer", "total_tokens",
                    F.expr("total_tokens - their + longer * length").alias("kept_tokens"),
                    F.expr("(all_documents - longer) / all_documents").alias("share_within")))


def token_counts(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """``length_histogram`` of the texts of ``docs``."""
    return length_histogram(token_lengths(docs, tokenizer, text_col))
