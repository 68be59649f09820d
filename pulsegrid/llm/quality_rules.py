"""Quality rules: text statistics and a log-likelihood ratio against trusted text.

The ratio compares two multinomials over hashed word n-grams, single words and pairs:
one of trusted documents, one of the whole corpus.  A document's ratio is its mean
over its n-grams, and a fixed threshold decides.  All steps are DataFrame functions;
only per-bucket counts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
#: Added to every bucket's count in both models, so that n-grams seen too rarely to judge stay near zero.
PRIOR = 5
#: The trusted model is fitted on at most this many trusted documents.
TRUSTED_DOCS = 20_000
#: Labelled good documents outside the trusted set lie above this, and nearly all bad ones below.
THRESHOLD = -0.15
LEAST_WORDS = 10
REPEAT_PERCENT = 20
WINDOW = 5
BLANK = r"[\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\x0c\r"


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), BLANK), lambda w: w != "")


def ngram_buckets(words: Column) -> Column:
    """Buckets of all words, and then of all pairs of neighbours."""
    bucket = lambda *x: F.pmod(F.hash(*x), F.lit(BUCKETS))
    return F.get(F.transform(F.array(words), lambda w: F.concat(
        F.transform(w, lambda x: bucket(x)),
        F.transform(F.slice(w, 2, F.size(w)), lambda x, i: bucket(F.get(w, i), x)))), F.lit(0))


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words that lie in a run of ``window`` words which the text has more than once."""
    # One pass of the pattern finds the run at every word; blanks are single here.
    run = r"(?<![^ ])(?=((?:[^ ]++ ){%d}[^ ]++))" % (window - 1)
    runs = F.regexp_extract_all(F.array_join(words, " "), F.lit(run), F.lit(1))

    def covered(g: Column) -> Column:
        # Sorted by hash, a repeated run has an equal neighbour; its start then covers up to the next.
        placed = F.sort_array(F.transform(g, lambda x, i: F.struct(F.xxhash64(x).alias("g"), i.alias("i"))))
        same = lambda s, x, k: F.coalesce(F.get(s, k)["g"] == x["g"], F.lit(False))
        again = F.transform(F.array(placed), lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, k: same(s, x, k - 1) | same(s, x, k + 1)), lambda x: x["i"])))
        gaps = F.transform(again, lambda p: F.aggregate(F.transform(
            p, lambda x, k: F.least(F.lit(window), F.coalesce(F.get(p, k + 1) - x, F.lit(window)))), F.lit(0), lambda a, x: a + x))
        return F.get(gaps, F.lit(0))

    unique = lambda g: F.size(F.array_distinct(g)) == F.size(g)
    count = F.get(F.transform(F.array(runs), lambda g: F.when(unique(g), 0).otherwise(covered(g))), F.lit(0))
    return F.when(F.size(words) > window, count).otherwise(0).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of ``text``.

    A null text has none of anything.  ``words`` stays for further use.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    return (docs.withColumn("words", words_of(F.col("text")))
            .withColumn("lines", lines)
            .withColumn("n_words", F.size("words").cast("long"))
            .withColumn("word_chars", F.char_length(F.array_join("words", "")).cast("long"))
            .withColumn("n_symbols", F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"))
            .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
            .withColumn("n_repeat_words", repeated_words(F.col("words"))).drop("lines"))


def ngram_ratios(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row with ``ratios``: ln(trusted share / corpus share) of every bucket.

    Counts cover all documents.  ``trusted`` holds doc_ids, of which the
    ``TRUSTED_DOCS`` first by hash are used, a list small enough to broadcast.
    """
    chosen = (trusted.select("doc_id").where("doc_id IS NOT NULL").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCS).withColumn("good", F.lit(1)))
    counts = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")
              .select(F.explode(ngram_buckets(words_of(F.col("text")))).alias("bucket"), "good").groupBy("bucket")
              .agg(F.count(F.lit(1)).alias("raw"), F.count("good").alias("good")))
    spark = docs.sparkSession
    table = (spark.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left")
             .na.fill(0).groupBy().agg(F.sort_array(F.collect_list(F.struct("bucket", "raw", "good"))).alias("t"),
                                       F.sum("raw").alias("all_raw"), F.sum("good").alias("all_good")))
    # The corpus is scaled to as many n-grams as the trusted documents have.
    expected = lambda x: F.coalesce(F.try_divide(x["raw"] * F.col("all_good"), F.col("all_raw")), F.lit(0.0))
    return table.select(F.transform("t", lambda x: F.log((x["good"] + PRIOR) / (expected(x) + PRIOR)).cast("float")).alias("ratios"))


def judge_documents(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, statistics, ``base_failed``, ``ratio`` and ``kept`` of every row of ``docs``.

    The column ``document`` holds all columns of the row, whatever their names.

    A document fails the base rules with fewer than ten words or with over a fifth of
    its words in repeated runs.  The others stay if their mean ratio reaches the
    threshold.  Without trusted documents every ratio is negligible and all stay.
    """
    ratios = ngram_ratios(docs, trusted).scalar()
    total = F.aggregate(ngram_buckets(F.col("words")), F.lit(0.0), lambda a, b: a + F.get(F.col("ratios"), b))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEAT_PERCENT * F.col("n_words"))
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("document"))
    return (text_statistics(rows).withColumn("ratios", ratios)
            .withColumn("base_failed", failed)
            .withColumn("ratio", F.when(F.col("n_words") > 0, total / (2 * F.col("n_words") - 1)).otherwise(0.0))
            .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= threshold)).drop("text", "words", "ratios"))
