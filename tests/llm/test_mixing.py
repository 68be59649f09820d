from pyspark.sql import functions as F

from pulsegrid.llm import mixing


def test_key_ranges_are_even_for_every_weight(spark):
    rows = 200_000
    for weight in (0.05, 0.3, 1.0):
        key = -F.log((F.col("id") + 0.5) / rows) / weight
        sizes = spark.range(rows).groupBy(mixing.key_range(key).alias("range")).count()
        assert sizes.agg(F.max("count")).first()[0] < rows / 1000
