"""Find test items inside documents: MinHash containment search by size class, then exact containment.

The test items are short and the documents long, so their similarity is tiny
even where an item is contained whole.  Only the items are therefore sketched:
items are put in classes by their number of shingles, and each keeps the least
hashes of its shingles, as many as its class asks for.  In the classes of short
items that is so many that two are left whatever part of an item may be missing.
A document in which enough of an item's sketch occurs is a candidate; the actual
shingles of both then decide.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvematch.llm.blocks import sent_if_small
from curvematch.session import checkpoint_root

#: Words are runs of letters and digits in any script; case does not matter.
BETWEEN_WORDS = r"[^\p{L}\p{N}]+"
#: Long items keep no more hashes than this.  At 80 % containment, fewer than two of twelve are
#: found once in five million times.
MOST_SKETCH = 12


def _words(text: str) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), BETWEEN_WORDS), lambda w: w != "")


def _shingles(words: str, size: int, join: Callable[..., Column], kind: str) -> Column:
    """All runs of ``size`` elements of an array column; one of all elements if there are fewer."""
    w = F.col(words)
    last = F.greatest(F.size(w) - size, F.lit(0))
    runs = F.transform(F.sequence(F.lit(0), last), lambda i: join(*[F.get(w, i + k) for k in range(size)]))
    return F.when(F.size(w) > 0, runs).otherwise(F.array().cast(f"array<{kind}>"))


def _texts(words: str, size: int) -> Column:
    return _shingles(words, size, lambda *w: F.concat_ws(" ", *w), "string")


def _hashes(words: str, size: int) -> Column:
    return _shingles(words, size, F.xxhash64, "bigint")


def contained_items(documents: DataFrame, items: DataFrame, words: int = 5, least: float = 0.8) -> DataFrame:
    """One row for each document and test item in it: doc_id, item_id, item_shingles, containment.

    ``items`` has item_id and text.  An item is in a document if at least ``least`` of its
    distinct shingles occur there.  An item of fewer words than a shingle is a single one of all its
    words and found wherever they stand together; items and documents without words are never matched.
    Repeated rows give the same row once.
    """
    checkpoint_root(documents.sparkSession)
    known = items.select("item_id", _words("text").alias("w")).withColumn("h", F.transform("w", lambda w: F.xxhash64(w)))
    lengths = known.select(F.least(F.size("w"), F.lit(words)).alias("n")).distinct().collect()
    sizes = sorted({r["n"] for r in lengths} - {0} | {words})  # at most one for each number of words up to a shingle
    known = known.select("item_id", F.array_distinct(F.arrays_zip(
        _texts("w", words).alias("shingle"), _hashes("h", words).alias("hash"))).alias("all"))
    known = known.where("size(all) > 0").distinct().select(
        "item_id", F.size("all").alias("item_shingles"), F.inline("all")).checkpoint()

    # the largest item of the class may lack so many shingles; two more make sure of two
    largest = F.pow(F.lit(2), F.ceil(F.log2("item_shingles")))
    kept = F.least(F.lit(MOST_SKETCH), F.floor(largest * (1 - least) + 1e-9) + 2)
    by_hash = Window.partitionBy("item_id").orderBy("hash")
    sketch = known.withColumn("rank", F.row_number().over(by_hash)).where(
        F.col("rank") <= kept).select("hash", "item_id", "item_shingles").checkpoint()

    hashed = documents.select("doc_id", F.transform(_words("text"), lambda w: F.xxhash64(w)).alias("w"))
    seen = hashed.select("doc_id", F.explode(F.concat(*[_hashes("w", n) for n in sizes])).alias("hash"))
    found = seen.join(sent_if_small(sketch), "hash").groupBy("doc_id", "item_id", "item_shingles").agg(
        F.count_distinct("hash").alias("hits"))
    candidates = found.where("hits >= least(2, item_shingles)").select("doc_id", "item_id").checkpoint()

    texts = documents.join(sent_if_small(candidates.select("doc_id").distinct()), "doc_id").select("doc_id", _words("text").alias("w"))
    exact = texts.select("doc_id", F.explode(F.array_distinct(F.concat(*[_texts("w", n) for n in sizes]))).alias("shingle"))
    exact = exact.join(sent_if_small(known.drop("hash")), "shingle").distinct().groupBy(
        "doc_id", "item_id", "item_shingles").agg(F.count("*").alias("shared"))
    exact = exact.withColumn("containment", F.col("shared") / F.col("item_shingles")).where(F.col("containment") >= least)
    return exact.join(candidates, ["doc_id", "item_id"], "left_semi").select("doc_id", "item_id", "item_shingles", "containment")
