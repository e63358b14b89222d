"""Near-duplicate vectors by collision counting on sorted random projections.

All vectors are projected on many random lines.  A vector is filed under the few
lines on which it lies furthest out, where other vectors are rare; how many it takes
for a pair at the similarity threshold to share a line is measured on random pairs
when the job starts.  Under each line the vectors are sorted by their projection.
A window centred on each vector gives its candidates, further projections count in
how many windows a pair collides, and pairs with enough collisions are compared
exactly.  The number of lines follows the square root of the number of vectors,
so work grows far slower than the number of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvematch.llm.blocks import in_blocks, row_groups, whole_groups
from curvematch.llm.components import connected_components
from curvematch.session import checkpoint_root

COUNTED = 32
WANTED_RECALL = 0.98
MOST_FILED = 24
BLOCK_ROWS = 4096
#: Vectors are projected in slices of about so many values.
MOST_VALUES = 4_000_000


def lines(count: int, depth: int, seed: int = 5) -> np.ndarray:
    """Random directions, one in each column."""
    return np.random.default_rng([seed, depth]).normal(size=(depth, count)).astype(np.float32)


def _outermost(values: np.ndarray, filed: int) -> np.ndarray:
    """The lines on which each vector lies furthest out, as 2 * line + side."""
    far = np.argpartition(-np.abs(values), filed - 1, axis=1)[:, :filed]
    return 2 * far + (np.take_along_axis(values, far, 1) > 0)


def calibrate(depth: int, count: int, least: float) -> tuple[int, float, int]:
    """Lines to file a vector under, window half-width and collisions to ask for, from random pairs at ``least``."""
    random = np.random.default_rng(11)
    a = random.normal(size=(2000, depth))
    b = random.normal(size=(2000, depth))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = least * a + np.sqrt(1 - least * least) * b / np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-9)
    table = lines(count, depth)
    filed = 1
    while filed < min(MOST_FILED, count):
        one, two = _outermost(a @ table, filed), _outermost(b @ table, filed)
        if (one[:, :, None] == two[:, None]).any((1, 2)).mean() >= WANTED_RECALL:
            break
        filed += 1
    window = 2.8 * np.sqrt(2 - 2 * least)
    counted = lines(COUNTED, depth, 6)
    collisions = (np.abs((a - b) @ counted) <= window / 2).sum(1)
    return filed, float(window), int(np.quantile(collisions, 1 - WANTED_RECALL))


def _compare(batches: Iterator[pa.RecordBatch], least: float, window: float, enough: int) -> Iterator[pa.RecordBatch]:
    """For each vector of a line, its links, and a tree of them.

    A pair may meet under several lines; it is counted under the first one whose window holds it.
    """
    for table in whole_groups(batches, ["depth", "line", "left", "right"]):
        a_out, b_out, n_out = [], [], []
        for begin, end in row_groups(table, ["depth", "line", "left", "right"]):
            part = table.slice(begin, end - begin)
            order = np.argsort(part["place"].to_numpy(), kind="stable")
            ids, place, copies, chunk = (part[c].to_numpy()[order] for c in ("vec_id", "place", "copies", "chunk"))
            line, crossing = part["line"][0].as_py(), part["left"][0].as_py() != part["right"][0].as_py()
            x = np.stack(part["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[order]).astype(np.float64)
            filed, places = (part[c].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[order] for c in ("lines", "places"))
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            counted = (x @ lines(COUNTED, x.shape[1], 6)).astype(np.float32)
            last = np.searchsorted(place, place + window, "right")
            links, tree = np.zeros(len(ids), np.int64), np.arange(len(ids))
            for i in range(len(ids) - 1):
                others = np.arange(i + 1, last[i])
                if crossing:
                    others = others[chunk[others] != chunk[i]]
                near = (np.abs(counted[others] - counted[i]) <= window / 2).sum(1) >= enough
                others = others[near]
                others = others[x[others] @ x[i] >= least] if len(others) else others
                if not len(others):
                    continue
                there = places[others][:, :, None]
                met = (filed[others][:, :, None] == filed[i]) & (np.maximum(there, places[i]) <= np.minimum(there, places[i]) + window)
                first = np.where(met.any(2), filed[others], np.iinfo(np.int32).max).min(1) == line
                counted_here = others[first]
                links[i] += copies[counted_here].sum()
                links[counted_here] += copies[i]
                fresh = others[tree[others] != tree[i]]
                _, one = np.unique(tree[fresh], return_index=True)
                a_out.append(np.full(len(one), ids[i]))
                b_out.append(ids[fresh[one]])
                n_out.append(np.zeros(len(one), np.int64))
                tree[np.isin(tree, tree[fresh])] = tree[i]
            some = np.flatnonzero(links)
            a_out.append(ids[some])
            b_out.append(ids[some])
            n_out.append(links[some])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in (a_out, b_out, n_out)], ["a", "b", "links"])


def link_vectors(vectors: DataFrame, least: float = 0.9, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row for each vector: vec_id, n_links, component_id, kept.

    ``vectors`` has vec_id and embedding.  Two vectors link if their cosine is at least ``least``;
    ``component_id`` is the smallest vec_id reachable over links.  Vectors that are null, empty, zero, or hold
    a null or non-finite component link with nothing, and so do vectors of different lengths.
    """
    checkpoint_root(vectors.sparkSession)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", "embedding", usable.alias("usable"))
    same = ["h1", "h2"]
    hashed = rows.where("usable").select("vec_id", "embedding", F.xxhash64("embedding").alias("h1"),
                                         F.xxhash64(F.lit(1), "embedding").alias("h2"))
    classes = hashed.groupBy(*same).agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")).checkpoint()
    members = hashed.select("vec_id", *same).join(classes, same).select("vec_id", "first_id", "copies").checkpoint()
    firsts = rows.join(members.where("vec_id = first_id").select("vec_id", "copies"), "vec_id").select(
        "vec_id", "copies", "embedding")
    sizes = firsts.groupBy(F.size("embedding").alias("depth")).count().collect()
    count = 1 << max(5, int(np.ceil(np.log2(max([r["count"] for r in sizes], default=1)) / 2)))
    settings = {r["depth"]: calibrate(r["depth"], count, least) for r in sizes}

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(2)
            depths = column.value_lengths().to_numpy()
            slices = [(depth, at[k:k + held]) for depth in np.unique(depths) for at in [np.flatnonzero(depths == depth)]
                      for held in [max(1, MOST_VALUES // max(count, int(depth)))] for k in range(0, len(at), held)]
            for depth, at in slices:
                rows = pa.array(at)
                flat = column.take(rows).flatten().to_numpy().reshape(len(rows), depth)
                x = flat.astype(np.float64)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                values = x @ lines(count, depth)
                found = _outermost(values, settings[depth][0])
                n, filed = found.shape
                again = np.repeat(np.arange(n), filed)
                ids = batch.column(0).take(rows).take(pa.array(again))
                copies = batch.column(1).take(rows).take(pa.array(again))
                place = np.abs(np.take_along_axis(values, found // 2, 1)).astype(np.float64)
                every = lambda x, kind: pa.ListArray.from_arrays(pa.array((np.arange(len(again) + 1) * x.shape[1]).astype(np.int32)), pa.array(x[again].reshape(-1).astype(kind)))
                yield pa.RecordBatch.from_arrays(
                    [ids, copies, pa.array(np.full(len(again), depth, np.int32)), pa.array(found.reshape(-1).astype(np.int32)),
                     pa.array(place.reshape(-1)), every(found, np.int32), every(place, np.float64), every(flat, np.float64)],
                    ["vec_id", "copies", "depth", "line", "place", "lines", "places", "vector"])

    filed = firsts.mapInArrow(file, "vec_id long, copies long, depth int, line int, place double, lines array<int>, places array<double>, vector array<double>").checkpoint()
    lengths = filed.groupBy("depth", "line").agg(F.count("*").alias("rows"))
    blocks = in_blocks(filed.join(lengths, ["depth", "line"]), ["depth", "line"], "rows", "vec_id", block_rows)
    width, enough = max([s[1] for s in settings.values()], default=0.0), min([s[2] for s in settings.values()], default=0)
    links = blocks.mapInArrow(lambda batches: _compare(batches, least, width, enough), "a long, b long, links long").checkpoint()
    components = connected_components(links.where("a != b").select("a", "b")).withColumnRenamed("node", "first_id")
    counts = links.groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("links"))
    found = members.join(components, "first_id", "left").join(counts, "first_id", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first_id").alias("component_id"))
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
