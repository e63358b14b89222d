"""Clean a document corpus for training: five stages, each written before the next reads it.

1. drop toxic documents,
2. keep one document of each group of near copies,
3. drop documents that hold a benchmark item,
4. blot out secrets,
5. mix the sources to their target weights.

``run(spark, folder)`` applies all of them to the folder's ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvematch.llm import decontaminate, jaccard_join, jobs, labelled, mixing, secret_scan, toxicity
from curvematch.llm.blocks import free_name, sent_if_small
from curvematch.session import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half; null and empty texts stay, and so do repeated rows."""
    held_out = labelled.remainder("doc_id", jobs.LABEL_PARTS) == 0
    field = toxicity.train(docs, jobs.read(spark, sf_dir, "labels").where(~held_out))
    column = free_name(docs, "toxicity")
    return toxicity.score(docs, field, column).where(F.col(column)["score"] < 0.5).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest doc_id from each group linked by 80 % of their five-word shingles.

    Of rows that share a doc_id one stays.  Texts without words are linked with nothing, so all of them stay.
    """
    kept = jaccard_join.link_documents(docs).where("doc_id = component_id").groupBy("doc_id").count().checkpoint()
    single = docs.join(sent_if_small(kept.where("count = 1").select("doc_id")), "doc_id", "left_semi")
    repeated = docs.join(sent_if_small(kept.where("count > 1").select("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.unionByName(repeated).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; null and empty texts hold none."""
    leaks = decontaminate.contained_items(docs, jobs.read(spark, sf_dir, "benchmark"))
    return docs.join(sent_if_small(leaks.select("doc_id").distinct().checkpoint()), "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All rows and columns, with secrets in the text replaced by a mark."""
    return secret_scan.redact(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with a column ``repeats`` that says how often each is to be read.

    Where the documents have such a column, the new one gets an underscore.  Rows that share a doc_id share their
    repeats.  Texts without words add nothing to a mix and are left out.
    """
    taken = mixing.mix_sources(docs, jobs.MIX_WEIGHTS).groupBy("doc_id").agg(F.sum("taken").alias("taken"), F.sum("size").alias("size"))
    repeats = taken.where("taken > 0").select("doc_id", F.ceil(F.col("taken") / F.col("size")).cast("int").alias(free_name(docs, "repeats")))
    return docs.join(sent_if_small(repeats.checkpoint()), "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("secret scans", redact_secrets),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages; each one's output is written as Parquet in the shared folder and read again."""
    docs = jobs.read(spark, sf_dir, "documents")
    out = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{out}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
