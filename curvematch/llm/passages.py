"""Find passages that repeat across documents, by content-defined chunks.

A gear hash rolls over the bytes of each text, and a chunk begins at each word whose hash
is the least of some ``WINDOW`` neighbouring words.  Beginnings depend on the text right after them
only, so an insertion moves no chunk but those it touches, and a passage copied elsewhere is cut alike.
Each chunk reaches over ``CHUNK_WORDS`` words, into the next chunks, so none is so short that it repeats
by chance.  Chunks are compared by digest; neighbouring repeated chunks form a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curvematch.llm import text
from curvematch.llm.blocks import free_name
from curvematch.session import checkpoint_root

#: Words are at least two bytes with their gap, so a chunk holds the 32 bytes that decide where it begins.
CHUNK_WORDS = 20
#: A shared passage of WINDOW + CHUNK_WORDS - 1 = 30 words has a chunk in common, and at most WINDOW - 1 words are missed at either edge.
WINDOW = 11
GEAR = (text.mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def beginnings(piece: text.Texts, found: text.Words) -> np.ndarray:
    """Numbers of the words at which chunks begin."""
    rolling = GEAR[piece.data]
    for shift in (1, 2, 4, 8, 16):
        rolling[shift:] = rolling[shift:] + (rolling[:-shift] << np.uint32(shift))
    owner = np.repeat(np.arange(len(piece.rows)), np.diff(found.first))
    at = np.flatnonzero(np.arange(len(owner)) + CHUNK_WORDS <= found.first[1:][owner])
    if len(at) < WINDOW:
        return at[:0]
    # the word's number breaks ties
    rank = (rolling[found.starts[at] + 31].astype(np.uint64) << np.uint64(32)) | at.astype(np.uint64)
    least = np.lib.stride_tricks.sliding_window_view(rank, WINDOW).min(1)
    least = least[owner[at[:len(least)]] == owner[at[WINDOW - 1:]]]
    return np.unique(least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's chunks: digest, first and end code point, and the number of the first word."""
    for batch in batches:
        ids = batch.column(0)
        for piece in text.slices(batch.column(1)):
            found = text.words(piece)
            begin = beginnings(piece, found)
            if not len(begin):
                continue
            starts, ends = found.starts[begin], found.ends[begin + CHUNK_WORDS - 1]
            owner = np.searchsorted(piece.offsets, starts, "right") - 1
            # a hash of the whole chunk: its bytes as one "word"
            whole = text.runs(piece.data, starts, ends)
            at = text.characters(piece.data)
            base = at[piece.offsets[owner]]
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(owner + piece.rows.start)), pa.array(whole.view(np.int64)),
                 pa.array((at[starts] - base).astype(np.int32)), pa.array((at[ends] - base).astype(np.int32)),
                 pa.array((begin - found.first[owner]).astype(np.int32))],
                ["doc_id", "digest", "start", "end", "word"])


def _shared(chunks: DataFrame) -> DataFrame:
    """The chunks that several documents hold, with the smallest doc_id among them."""
    known = chunks.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"))
    return chunks.join(known.where("first_doc_id < last").drop("last"), "digest")


def repeated_passages(documents: DataFrame, least_words: int = 30) -> DataFrame:
    """One row for each repeated passage of a document: doc_id, start, end, words, first_doc_id.

    Positions count code points, ends exclusive.  A passage is a run of chunks that all occur
    in some other document too, with at least ``least_words`` words; up to ten words may be missing
    at either edge, so at the default every shared passage of 50 words is found.  ``first_doc_id`` is the smallest
    doc_id that holds the text in such a passage, so the copy to keep is the one with doc_id = first_doc_id.
    Where it changes within a passage, each part has a row of its own, which may be shorter.
    Documents without a repeated passage, among them null and empty texts, have no row.  Repeats
    inside one document do not count.
    """
    checkpoint_root(documents.sparkSession)
    chunks = documents.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        _chunks, "doc_id long, digest long, start int, end int, word int")
    order = Window.partitionBy("doc_id").orderBy("word")
    number = lambda begins: F.sum(F.coalesce(begins, F.lit(True)).cast("int")).over(order)
    gap = F.lag("word").over(order) + CHUNK_WORDS < F.col("word")
    runs = _shared(chunks).drop("first_doc_id").distinct().withColumn("gap", gap).withColumn("run", number(F.col("gap")))
    whole = Window.partitionBy("doc_id", "run")
    runs = runs.withColumn("words", F.max("word").over(whole) + CHUNK_WORDS - F.min("word").over(whole))
    # a document that shares less than a passage does not count as a holder
    held = _shared(runs.where(F.col("words") >= least_words).drop("gap", "run", "words").checkpoint())
    parts = held.withColumn("begins", gap | (F.lag("first_doc_id").over(order) != F.col("first_doc_id")))
    parts = parts.withColumn("part", number(F.col("begins"))).withColumn("end", F.least("end", F.lead("start").over(order)))
    parts = parts.withColumn("last_word", F.least(F.col("word") + CHUNK_WORDS, F.lead("word").over(order)))
    return parts.groupBy("doc_id", "part").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), (F.max("last_word") - F.min("word")).cast("long").alias("words"),
        F.first("first_doc_id").alias("first_doc_id")).drop("part")


def drop_repeats(documents: DataFrame, least_words: int = 30) -> DataFrame:
    """Cut repeated passages out of every document but the first that holds them.

    All rows and all other columns stay, whatever their names; null and empty texts stay as they are.
    """
    doc_id, spans = free_name(documents, "passage_id"), free_name(documents, "passage_spans")
    cut = repeated_passages(documents, least_words).where("doc_id != first_doc_id")
    cut = cut.groupBy(F.col("doc_id").alias(doc_id)).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias(spans))
    rows = documents.join(cut, F.col("doc_id") == F.col(doc_id), "left")
    step = lambda state, s: F.struct(
        s["end"].alias("at"), F.concat(state["out"], F.substring(F.col("text"), state["at"] + 1, s["start"] - state["at"])).alias("out"))
    left = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, lambda state: F.concat(
        state["out"], F.substring(F.col("text"), state["at"] + 1, F.length("text"))))
    return rows.withColumn("text", F.when(F.col(spans).isNotNull(), left).otherwise(F.col("text"))).select(*documents.columns)
