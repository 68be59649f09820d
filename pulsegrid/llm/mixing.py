"""Mix sources to target weights by weighted sampling without replacement.

Each source has a budget of words.  Whole passes over the source come first; the
rest of the budget goes to documents in the order of Efraimidis-Spirakis keys,
which draws them one by one with a probability in proportion to their quality.
Keys are hashes of the document, so that a rerun draws the same ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.llm.text import WORD

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_PASSES = 2
#: Ranges of the sampling key for each unit of its logarithm; only the rows of one range of a source are sorted together.
KEY_RANGES = 512


def letter_share(text: Column) -> Column:
    """Share of words that are plain text: a cheap quality weight from 0.05 to 1."""
    plain = F.regexp_count(text, F.lit(r"(?<![^\x20\x09-\x0D])\p{L}+[.,;:!?]?(?![^\x20\x09-\x0D])"))
    return F.greatest(F.lit(0.05), F.coalesce(F.try_divide(plain, F.regexp_count(text, F.lit(WORD))), F.lit(0.0)))


def key_range(key: Column) -> Column:
    """The range of a sampling key.

    The logarithm of an exponential key has the same spread for every weight, so no
    range gets more than 1 in e * KEY_RANGES of a source's rows, whatever their weights.
    """
    return F.floor(KEY_RANGES * F.log(F.greatest(key, F.lit(2.0 ** -60))))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_PASSES) -> DataFrame:
    """(source, source_size, target) from a table (source, source_size).

    Sources by code point, null last, take the weights in turn and share ``share``
    times all words.  No target exceeds ``most`` times its source; what is left over
    is shared again by weight.  The table has one row a source.
    """
    every = Window.partitionBy()
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    table = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
             .withColumn("cap", most * F.col("source_size")).withColumn("bar", F.col("cap") / F.col("weight")))
    # In this order the capped sources come first; the level is what a unit of weight gets after them.
    order = Window.orderBy("bar", "source")
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(every) - before) / rest
    table = table.withColumn("level", level)
    first = F.min(F.when(F.col("level") < F.col("bar"), F.struct("bar", "level"))).over(every)
    return table.select("source", "source_size", F.coalesce(F.least("cap", first["level"] * F.col("weight")), "cap").alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                most: float = MOST_PASSES, seed: int = 17, whole: bool = False) -> DataFrame:
    """How many words the mix takes of every document, repeats counted.

    ``docs`` has doc_id, source and text.  Returns (doc_id, size, source_size, target,
    taken): a document is taken whole, ``taken / size`` times.  The last document
    that a budget reaches goes in if at least half of it fits, so a source misses
    its target by half a document at most.  Null texts have size 0, a null source is
    a source, equal keys follow by doc_id, and repeated rows are drawn one by one.
    With ``whole``, the column ``document`` holds all columns of the row that was drawn.
    """
    carried = ["document"] if whole else []
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11)
    chance = (bits + 0.5) / float(1 << 53)
    rows = docs.select("doc_id", F.struct("source").alias("s"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       (-F.log(chance) / letter_share(F.col("text"))).alias("key"),
                       *(F.struct(*docs.columns).alias(x) for x in carried)).checkpoint()
    rows = rows.withColumn("range", key_range(F.col("key")))
    ranges = rows.groupBy("s", "range").agg(F.sum("size").alias("range_size")).checkpoint()
    sizes = ranges.groupBy("s").agg(F.sum("range_size").alias("source_size")).select("s.source", "source_size")
    targets = source_targets(sizes, weights, share, most).select(F.struct("source").alias("s"), "source_size", "target")
    before = F.sum("range_size").over(Window.partitionBy("s").orderBy("range")) - F.col("range_size")
    ranges = ranges.withColumn("before", before).join(targets, "s").drop("range_size")

    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    budget = F.col("target") - passes * F.col("source_size")
    reached = F.col("before") - F.col("size") / 2 + F.sum("size").over(
        Window.partitionBy("s", "range").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    return (rows.join(ranges, ["s", "range"]).withColumn("reached", reached)
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * (passes + F.when(F.col("reached") <= budget, 1).otherwise(0))).alias("taken"), *carried))
