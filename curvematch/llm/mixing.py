"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a fixed random order.  A document's
virtual finish time is the number of words its source has served up to and
including it, divided by the source's target, so a source with a larger target
moves ahead faster.  The mix is the first part of all queues merged by finish
time that fits into the word budget.  A queue may be served more than once, up
to ``most_repeats``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvematch.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
QUEUE_PARTS = 4096
TIME_CELLS = 4096


def source_targets(sizes: DataFrame, weights: list[float], share: float, most_repeats: int) -> DataFrame:
    """One row for each source: source, source_size, target.

    Weights go to the sources by code point, null last, and repeat.  Together the targets
    are ``share`` of all words.  A target stops at ``most_repeats`` times its source; what is
    left is shared by weight among the rest.  Sorted by the point at which they fill up, the
    first sources are full and all others get the same words per weight.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    table = F.array(*[F.lit(float(w)) for w in weights])
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    full = F.col("source_size") * float(most_repeats)
    weighed = per_source.withColumn("weight", F.get(table, position % len(weights))).withColumn("full", full)
    order = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    filled = F.coalesce(F.sum("full").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (F.sum("source_size").over(everything) * share - filled) / open_weight
    levels = weighed.withColumn("level", level).withColumn("fits", F.col("full") <= F.col("level") * F.col("weight"))
    common = F.min(F.when(~F.col("fits"), F.struct(F.col("full") / F.col("weight"), "source", "level"))).over(everything)
    target = F.when(F.col("fits"), F.col("full")).otherwise(common["level"] * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def _cell(finish: Column) -> Column:
    """Order-preserving cells of finish time: even up to 2, then by powers, so there are few of them."""
    return F.floor(TIME_CELLS * F.when(finish <= 2, finish).otherwise(1 + F.log2(finish))).cast("long")


def mix_sources(documents: DataFrame, weights: list[float], share: float = 1.5, most_repeats: int = 2,
                seed: int = 17) -> DataFrame:
    """One row for each document: doc_id, size, source_size, target, taken.

    ``size`` is its number of words (null text: 0) and ``taken`` the words the mix takes of
    it, repeats counted.  The same input gives the same mix.  Rows equal in every column are
    separate documents that are taken one after the other.
    """
    checkpoint_root(documents.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = documents.select("doc_id", "source", size.alias("size")).withColumn(
        "draw", F.xxhash64(F.lit(seed), "doc_id")).checkpoint()
    targets = source_targets(sizes, weights, share, most_repeats).checkpoint()

    # words served before each document: whole parts of the queue, then documents within the part
    part = F.shiftrightunsigned("draw", 64 - (QUEUE_PARTS - 1).bit_length())
    queue = sizes.withColumn("part", part)
    parts = queue.groupBy("source", "part").agg(F.sum("size").alias("words"))
    ahead = F.sum("words").over(Window.partitionBy("source").orderBy("part")) - F.col("words")
    parts = parts.select(F.col("source").alias("s"), F.col("part").alias("p"), ahead.alias("ahead"))
    within = Window.partitionBy("source", "part").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    queue = queue.withColumn("served", F.sum("size").over(within))
    queue = queue.join(parts, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p"))).withColumn(
        "served", F.col("served") + F.col("ahead")).drop("s", "p", "ahead", "part")
    known = targets.select(F.col("source").alias("s"), "source_size", "target")
    queue = queue.join(known, F.col("source").eqNullSafe(F.col("s"))).drop("s").checkpoint()

    finish = lambda turn: (F.col("served") + turn * F.col("source_size")) / F.col("target")
    turns = F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1)))
    served = queue.where("size > 0 and target > 0").withColumn("turn", turns).select(
        finish(F.col("turn")).alias("finish"), "draw", "doc_id", "size").withColumn("cell", _cell(F.col("finish")))
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    cells = served.groupBy("cell").agg(F.sum("size").alias("words"))
    cells = cells.withColumn("before", F.sum("words").over(Window.orderBy("cell")) - F.col("words"))
    # the cell in which the budget runs out; only its documents are put in order one by one
    last = cells.where(F.col("before") <= budget).orderBy(F.desc("cell")).first()
    taken = F.lit(0)
    if last:
        order = F.struct("finish", "draw", "doc_id")
        total = F.sum("size").over(Window.orderBy("finish", "draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
        edge = served.where(F.col("cell") == last["cell"]).withColumn("total", total + last["before"]).where(
            F.col("total") <= budget).agg(F.max(order).alias("edge")).first()["edge"]
        for turn in range(most_repeats):
            time = finish(F.lit(turn))
            inside = _cell(time) < last["cell"]
            if edge:
                last_time, last_draw, last_id = (F.lit(value).cast(kind) for value, kind in zip(
                    edge, ("double", "long", queue.schema["doc_id"].dataType), strict=True))
                sooner = (F.col("draw") < last_draw) | ((F.col("draw") == last_draw) & (F.col("doc_id") <= last_id))
                inside = inside | (time < last_time) | ((time == last_time) & sooner)
            taken = taken + F.when((F.col("target") > 0) & inside, F.col("size")).otherwise(0)
    return queue.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))
