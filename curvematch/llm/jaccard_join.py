"""Exact Jaccard self-join of documents on word shingles, with adaptive multi-match prefixes.

Two documents whose shingle sets reach a similarity t share at least m of
their first ``n - ceil(t * n) + m`` shingles in any common order, for every m
(n: set size).  A document whose prefix would draw many candidates gets a larger
m: its prefix is longer, and a pair must share the lesser m of the two.  The join
works in three steps, each on fewer documents:

1. Rare shingles come first, and documents that share one of their m = 1 prefix may
   meet.  A parity bitmap of each set gives a lower bound on the difference of two
   sets, so pairs that merely share a phrase are refused at once.  Documents connected
   this way form a family, and every link lies inside one.
2. The adaptive prefixes of a family are joined.  Pairs that share too few shingles of
   them are no candidates, and only documents with a candidate go on.
3. The whole sets of the candidates, as hashes, are compared exactly.

Documents with equal sets are joined by digest beforehand and travel once.
In each step groups beyond a block are dealt to several tasks (see ``linked_groups``),
so neither a hot shingle nor a huge family meets in one task, and a family of copies
costs in proportion to its size.  Tasks return trees of links rather than all pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvematch.llm import text
from curvematch.llm.blocks import forest, linked_groups, sent_if_small, whole_groups
from curvematch.session import checkpoint_root

SKETCH_BITS = 20
SKETCH_PARTS = 64
BLOCK_ROWS = 4096
MOST_BITMAP_BITS = 8192
#: A set takes up the room of one more row of a block for each so many shingles.
ROOM = 1024


class Rule(NamedTuple):
    """Two sets link when ``100 * intersection >= percent * union``; shingles have ``words`` words."""

    words: int = 5
    percent: int = 80

    def prefix(self, n: np.ndarray | int, matches: np.ndarray | int = 1) -> np.ndarray | int:
        """Shingles of a set of n that hold at least ``matches`` of those shared with any linked set."""
        return np.minimum(n, n - -(-n * self.percent // 100) + matches)

    def linked(self, shared: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
        return (100 * shared >= self.percent * (n + m - shared)) & (shared > 0)

    def most_apart(self, total: np.ndarray) -> np.ndarray:
        """The largest symmetric difference of two linked sets whose sizes add up to ``total``."""
        return total * (100 - self.percent) // (100 + self.percent)


def _sets(column: pa.Array, rule: Rule) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of each text."""
    for piece in text.slices(column):
        hashes, first = text.shingles(text.words(piece), rule.words)
        for k, row in enumerate(piece.rows):
            yield row, np.unique(hashes[first[k]:first[k + 1]])


def _frequencies(documents: DataFrame, rule: Rule) -> np.ndarray:
    """Coarse document frequency (half powers of two) of every shingle, by ``SKETCH_BITS`` of its hash.

    The table has a fixed size whatever the corpus; each task sends its counts in parts
    that are added up elsewhere.  It only orders shingles, so collisions cost time, never links.
    """
    size = (1 << SKETCH_BITS) // SKETCH_PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SKETCH_BITS, np.uint32)
        for batch in batches:
            for piece in text.slices(batch.column(0)):
                hashes, _ = text.shingles(text.words(piece), rule.words)
                total += np.bincount((hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64),
                                     minlength=len(total)).astype(np.uint32)
        if total.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(SKETCH_PARTS), pa.int32()), pa.array([x.tobytes() for x in total.reshape(-1, size)])],
                ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"], strict=True):
                sums.setdefault(part, np.zeros(size, np.uint64))
                sums[part] += np.frombuffer(counts.as_buffer(), np.uint32)
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums), pa.int32()),
                 pa.array([np.ceil(2 * np.log2(x + 1.0)).astype(np.uint8).tobytes() for x in sums.values()])],
                ["part", "counts"])

    parts = documents.select("text").mapInArrow(count, "part int, counts binary")
    rows = parts.repartition("part").mapInArrow(add, "part int, counts binary").collect()
    table = np.zeros((SKETCH_PARTS, size), np.uint8)
    for row in rows:
        table[row["part"]] = np.frombuffer(row["counts"], np.uint8)
    return table.reshape(-1)


def _ordered(hashes: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    """The same set with rare shingles first; ties by hash, so all documents agree."""
    return hashes[np.argsort(frequency[hashes >> np.uint64(64 - SKETCH_BITS)], kind="stable")]


def _matches(plain: np.ndarray, n: int, frequency: np.ndarray, rule: Rule) -> int:
    """How many shingles of its prefix a set of n has to share: more, the more documents its ``plain`` prefix would draw."""
    if not n:
        return 1
    cost = frequency[plain >> np.uint64(64 - SKETCH_BITS)].mean() / 2
    return int(np.clip(cost, 1, max(1, min(n // 8, -(-n * rule.percent // 100)))))


def _bitmap(hashes: np.ndarray) -> bytes:
    """Parity of the shingles that fall on each bit; larger sets get more bits."""
    bits = 256
    while bits < min(len(hashes), 2 * MOST_BITMAP_BITS) / 2:
        bits *= 2
    return np.packbits(np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1,
                       bitorder="little").tobytes()


def _folded(maps: dict[int, np.ndarray], slot: np.ndarray, width: np.ndarray, rows: np.ndarray,
            narrow: int) -> np.ndarray:
    """The rows' bitmaps at ``narrow`` bytes: halves of a wider one are added, which keeps parities right."""
    out = np.empty((len(rows), narrow // 8), np.uint64)
    for w in np.unique(width[rows]):
        at = width[rows] == w
        table = maps[int(w)][slot[rows[at]]]
        out[at] = np.bitwise_xor.reduce(table.reshape(len(table), -1, narrow // 8), 1)
    return out


def _near(a: np.ndarray, b: np.ndarray, maps: dict[int, np.ndarray], slot: np.ndarray, width: np.ndarray,
          size: np.ndarray, rule: Rule) -> np.ndarray:
    """Which pairs (a, b) can still be linked by their sizes and bitmaps."""
    low, high = np.minimum(size[a], size[b]), np.maximum(size[a], size[b])
    fits = np.flatnonzero(100 * low >= rule.percent * high)
    a, b, keep = a[fits], b[fits], np.zeros(len(fits), bool)
    for (wide, narrow) in {(max(x), min(x)) for x in zip(width[a].tolist(), width[b].tolist(), strict=True)}:
        same = np.flatnonzero(np.maximum(width[a], width[b]) * 65536 + np.minimum(width[a], width[b])
                              == wide * 65536 + narrow)
        for begin in range(0, len(same), 1 << 16):
            s = same[begin:begin + (1 << 16)]
            first, second = (_folded(maps, slot, width, rows[s], narrow) for rows in (a, b))
            apart = np.bitwise_count(first ^ second).sum(1, dtype=np.int64)
            keep[s] = apart <= rule.most_apart(size[a[s]].astype(np.int64) + size[b[s]])
    return fits[keep]


def _meetings(batches: Iterator[pa.RecordBatch], rule: Rule) -> Iterator[pa.RecordBatch]:
    """Trees over documents that share a prefix shingle and whose bitmaps allow a link."""
    for group in whole_groups(batches, ["shingle", "left", "right"]):
        ids, size = group["doc_id"].to_numpy(), group["size"].to_numpy()
        data = group["bitmap"].combine_chunks()
        offsets = np.frombuffer(data.buffers()[1], np.int32)[data.offset:data.offset + len(data) + 1]
        width, slot, maps = np.diff(offsets), np.zeros(len(data), np.int64), {}
        raw = np.frombuffer(data.buffers()[2], np.uint8)
        for w in np.unique(width):
            rows = np.flatnonzero(width == w)
            slot[rows] = np.arange(len(rows))
            maps[int(w)] = np.stack([raw[offsets[r]:offsets[r + 1]] for r in rows]).view(np.uint64)
        links = forest(group, ["shingle", "left", "right"], lambda a, b: _near(a, b, maps, slot, width, size, rule))
        yield pa.RecordBatch.from_arrays([pa.array(ids[links[0]]), pa.array(ids[links[1]])], ["a", "b"])


def _sharing(batches: Iterator[pa.RecordBatch], rule: Rule, whole: bool) -> Iterator[pa.RecordBatch]:
    """Trees over documents of a family that share enough: of their prefixes, or of their ``whole`` sets."""
    for group in whole_groups(batches, ["family", "left", "right"]):
        ids, size, wanted = (group[c].to_numpy() for c in ("doc_id", "size", "wanted"))
        lists = group["shingles"].combine_chunks()
        token = np.unique(lists.flatten().to_numpy(), return_inverse=True)[1]
        start = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
        sets = [token[a:b] for a, b in itertools.pairwise(start)]
        seen = np.zeros(len(token), bool)

        def linked(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            """Pairs arrive with equal ``a`` together, so one document is marked once for all its partners."""
            out = [np.zeros(0, np.int64)]
            fits = np.flatnonzero(100 * np.minimum(size[a], size[b]) >= rule.percent * np.maximum(size[a], size[b]))
            for run in np.split(fits, np.flatnonzero(np.diff(a[fits])) + 1) if len(fits) else []:
                one, others = a[run[0]], b[run]
                seen[sets[one]] = True
                cuts = np.concatenate(([0], np.cumsum([len(sets[o]) for o in others])[:-1]))
                shared = np.add.reduceat(seen[np.concatenate([sets[o] for o in others])].astype(np.int64), cuts)
                seen[sets[one]] = False
                enough = rule.linked(shared, size[one], size[others]) if whole else shared >= np.minimum(wanted[one], wanted[others])
                out.append(run[enough])
            return np.concatenate(out)

        links = forest(group, ["family", "left", "right"], linked)
        yield pa.RecordBatch.from_arrays([pa.array(ids[links[0]]), pa.array(ids[links[1]])], ["a", "b"])


def _families(components: DataFrame, described: DataFrame) -> DataFrame:
    """doc_id, family, weight and the family's total weight; large sets take the room of several rows."""
    weights = described.groupBy("doc_id").agg((1 + F.floor(F.max("size") / ROOM)).alias("weight"))
    named = components.select(F.col("node").alias("doc_id"), F.col("component").alias("family")).join(weights, "doc_id")
    return sent_if_small(named.join(named.groupBy("family").agg(F.sum("weight").alias("total")), "family").checkpoint())


def link_documents(documents: DataFrame, rule: Rule = Rule(), block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row for each document: doc_id, n_shingles, component_id.

    ``component_id`` is the smallest doc_id reachable over links of ``rule``.  Null,
    empty and blank texts have no shingles and stay alone; a text with fewer words than
    a shingle counts as one shingle.  Further columns of ``documents`` are ignored.
    """
    checkpoint_root(documents.sparkSession)
    documents = documents.select("doc_id", "text")
    frequency = _frequencies(documents, rule)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, matches, digests, prefixes, bitmaps = [], [], [], [], []
            for _, found in _sets(batch.column(1), rule):
                sizes.append(len(found))
                mixed = text.mix(found ^ np.uint64(rule.words))
                digests.append((int(found.sum(dtype=np.uint64)), int(mixed.sum(dtype=np.uint64))))
                order = _ordered(found, frequency)
                matches.append(_matches(order[:rule.prefix(len(found))], len(found), frequency, rule))
                prefixes.append(order[:rule.prefix(len(found), matches[-1])].view(np.int64))
                bitmaps.append(_bitmap(found))
            offsets = np.concatenate(([0], np.cumsum([len(p) for p in prefixes]))).astype(np.int32)
            first, second = np.array(digests, np.uint64).reshape(-1, 2).T.copy().view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int32()), pa.array(matches, pa.int32()), pa.array(first), pa.array(second),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(prefixes))), pa.array(bitmaps, pa.binary())],
                ["doc_id", "size", "wanted", "d1", "d2", "prefix", "bitmap"])

    described = documents.mapInArrow(
        describe, "doc_id long, size int, wanted int, d1 long, d2 long, prefix array<long>, bitmap binary").checkpoint()
    classes = described.where("size > 0").groupBy("size", "d1", "d2").agg(F.min("doc_id").alias("first_id"))
    members = described.select("doc_id", "size", "d1", "d2").join(classes, ["size", "d1", "d2"], "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("first_id", "doc_id").alias("first_id")
    ).checkpoint()

    firsts = members.where("doc_id = first_id and n_shingles > 0").select("doc_id")
    plain = F.expr("slice(prefix, 1, size(prefix) - wanted + 1)")
    tokens = described.join(firsts, "doc_id", "left_semi").select("doc_id", F.explode(plain).alias("shingle"))
    shared = tokens.groupBy("shingle").agg(F.count("*").alias("total")).where("total > 1").checkpoint()
    postings = tokens.join(shared, "shingle").join(described.select("doc_id", "size", "bitmap"), "doc_id")
    met = linked_groups(postings.withColumn("weight", F.lit(1)), "shingle", lambda batches: _meetings(batches, rule), block_rows)

    prefixes = described.select("doc_id", "size", "wanted", F.col("prefix").alias("shingles"))
    drawn = linked_groups(prefixes.join(_families(met, described), "doc_id"), "family",
                          lambda batches: _sharing(batches, rule, False), block_rows)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in itertools.batched(_sets(batch["text"], rule), 500):
                rows = batch.select(["doc_id", "family", "weight", "total"]).take(pa.array([row for row, _ in some]))
                sets = [found.view(np.int64) for _, found in some]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array([len(x) for x in sets], pa.int32()), pa.array(sets, pa.list_(pa.int64()))],
                    [*rows.schema.names, "size", "shingles"])

    def with_sets(rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(
            hashed, "doc_id long, family long, weight long, total long, size int, shingles array<long>").withColumn("wanted", F.lit(0))

    components = linked_groups(documents.join(_families(drawn, described), "doc_id"), "family",
                               lambda batches: _sharing(batches, rule, True), block_rows, with_sets)
    components = components.withColumnRenamed("node", "first_id")
    return members.join(components, "first_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
