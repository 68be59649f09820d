"""The whole corpus pipeline, and corpus jobs on executors without this package."""

import os
import random
import subprocess
import sys
from pathlib import Path

import corpus_pipeline

REPO = Path(corpus_pipeline.__file__).parent
CLASHES = ["words", "lines", "kept", "ratio", "n_words", "turn", "row_key", "n_replaced", "document", "part", "size"]


def corpus(spark, folder):
    """Documents made up for these tests: prose, copies, a repeated line, nulls, and columns named like those of the stages."""
    rng = random.Random(6)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(30, 300))) for _ in range(80)]
    texts += [texts[0], texts[1] + " end", "same line again\n" * 40, None, "", "call 212-555-0187 " + " ".join(rng.choices(words, k=90))]
    rows = [(i, x, "en", f"s{i % 3}", len(x or ""), *[f"own {c}" for c in CLASHES]) for i, x in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHES)
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_all_stages_keep_columns_and_clean_documents(spark, tmp_path):
    corpus(spark, tmp_path)
    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        new = stage(spark, docs, str(tmp_path)).checkpoint()
        assert new.columns == docs.columns and new.where(" OR ".join(f"{c} <> 'own {c}'" for c in CLASHES)).isEmpty()
        seen[name], docs = {r.doc_id: r.text for r in new.select("doc_id", "text").collect()}, new
    assert set(seen["quality rules"]) == set(range(82)) | {85}
    assert set(seen["n-gram Jaccard join"]) == set(range(80)) | {85}
    assert not any("212-555-0187" in x for x in seen["personal data"].values())
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in pieces.collect()} == set(seen["source mixing"]) and pieces.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").isEmpty()


SCRIPT = """
import sys, tempfile
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
         .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="no-package-")).getOrCreate())
spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
def found(_):
    import importlib.util
    return [importlib.util.find_spec("pulsegrid") is not None]
assert spark.sparkContext.parallelize([0], 1).mapPartitions(found).collect() == [False]
sys.path.insert(0, sys.argv[1])
from pulsegrid.llm import queries as q
for job in (q.token_totals, q.packed_documents, q.fewest_sequences, q.aligned_tokenizers, q.similar_documents, q.best_products):
    assert job(spark, sys.argv[2]).count() > 0, job
"""


def test_executors_need_not_have_the_package(data_dir, tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT, str(REPO), f"{data_dir}/sf0.001"], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-3000:]
