"""Ready-made jobs over a folder of tables: one for each operator.

Folders hold ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``benchmark`` (item_id, text) and ``embeddings``
(vec_id, embedding) as ``<table>.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvematch.llm import labelled, language, quality
from curvematch.llm.decontaminate import contained_items
from curvematch.llm.jaccard_join import Rule, link_documents
from curvematch.llm.mixing import mix_sources
from curvematch.llm.packing import binary_sequences
from curvematch.llm.passages import repeated_passages
from curvematch.llm.secret_scan import PATTERNS, find_secrets
from curvematch.llm.toxicity import score, train
from curvematch.llm.vectors import link_vectors

#: Labels of every fifth document by checksum are kept for evaluation and never trained on.
LABEL_PARTS = 5
#: Languages are learned from all documents but every fourth.
LANGUAGE_PARTS, LANGUAGE_HELD_OUT = 4, 2
#: Good documents are the rule, so a score counts as good from here on.
GOOD_SCORE = 0.3
MIX_WEIGHTS = [5, 2, 1]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from a model that never sees the held-out labels."""
    held_out = labelled.remainder("doc_id", LABEL_PARTS) == 0
    documents = read(spark, folder, "documents")
    field = train(documents, read(spark, folder, "labels").where(~held_out))
    scored = score(documents.select("doc_id", "text"), field)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity.score").alias("score"),
                         (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
                         F.col("toxicity.spans").alias("spans"))


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by 90 % of their three-word shingles."""
    return link_documents(read(spark, folder, "documents"), Rule(words=3, percent=90))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item."""
    return contained_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and text form of the secrets in every document."""
    found = find_secrets(read(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*[kind for kind, *_ in PATTERNS]))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind, *_ in PATTERNS],
                        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of 5 : 2 : 1 takes of every document."""
    return mix_sources(read(spark, folder, "documents"), MIX_WEIGHTS)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from a network that never sees the held-out documents."""
    documents = read(spark, folder, "documents")
    held_out = labelled.remainder("doc_id", LANGUAGE_PARTS) == LANGUAGE_HELD_OUT
    net, names = language.train(documents.where(~held_out))
    found = language.identify(documents.select("doc_id", "text"), net, names)
    return found.select("doc_id", held_out.alias("held_out"), F.col("predicted.language").alias("lang_pred"),
                        F.col("predicted.probability").alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, from a network that never sees the held-out labels."""
    documents = read(spark, folder, "documents")
    held_out = labelled.remainder("doc_id", LABEL_PARTS) == 0
    model = quality.train(documents, read(spark, folder, "labels").where(~held_out))
    scored = quality.score(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= GOOD_SCORE).cast("int").alias("predicted"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that occur in more than one document."""
    return repeated_passages(read(spark, folder, "documents"))


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors linked by a cosine of 0.9 or more."""
    return link_vectors(read(spark, folder, "embeddings"))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of at most 4096 tokens, with a checksum of its ids.

    ``tokenizers`` is the folder of tokenizer files, by default the one that TOKENIZER_DIR names.
    """
    tokenizer = Path(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    return binary_sequences(read(spark, folder, "documents"), tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"))
