"""Repair of conversations whose turns break the order: an optional system turn, then user and assistant in turn.

Turns are kept, given another role, deleted or inserted at a price.  The cheapest repair is a
Wagner-Fischer alignment of the turns to every feasible length of the alternating role string.
These strings share their endings, so one table, filled from the last turn, serves all lengths;
it is filled only inside Ukkonen's band, the cells that a quick first repair does not already
beat.  Where several repairs cost the same, their audits are traced back and the least one counts.

A long conversation is cut into pieces.  Each is aligned by itself for every role it may follow
and end with, and the pieces' results are joined in order, which gives the same repair as the whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvematch.operators.numbering import number_within
from curvematch.session import checkpoint_root

#: Prices of the edits; a turn of the right role is kept for nothing.
RENAME, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
PIECE_TURNS = 512
_FAR = 1 << 29

Path = tuple[int, str]


class Repairs(NamedTuple):
    """``turns``: the repaired ones; ``reports``: one row for each conversation."""

    turns: DataFrame
    reports: DataFrame


def _incumbent(roles: str, faults: str, last: str) -> int:
    """What it costs at most to end with ``last``: keep what fits from the back, delete the rest, insert at the front."""
    wanted, cost = last, 2 * INSERT
    for role, fault in zip(reversed(roles), reversed(faults), strict=True):
        if role == wanted and fault == ".":
            wanted = "a" if role == "u" else "u"
        else:
            cost += DELETE
    return cost


class _Table:
    """Costs of aligning the turns from each one on with the last r roles of a string that ends with ``last``."""

    def __init__(self, roles: str, faults: str, last: str):
        self.roles, self.faults, self.last, self.other = roles, faults, last, "u" if last == "a" else "a"
        turns, most = len(roles), _incumbent(roles, faults, last)
        width = turns + most // INSERT + 2
        steps = INSERT * np.arange(width)
        right = np.arange(width) % 2 == 1
        self.rows = rows = np.full((turns + 1, width), _FAR)
        rows[turns, :most // INSERT + 1] = steps[:most // INSERT + 1]
        for i in range(turns - 1, -1, -1):
            left = turns - i
            low, high = max(0, left - most // DELETE), min(width, left + most // INSERT + 1)
            row = rows[i + 1, low:high] + DELETE
            if faults[i] in ".t":
                fits = right[low:high] if roles[i] == last else ~right[low:high] if roles[i] == self.other else np.zeros(high - low, bool)
                before = rows[i + 1, low - 1:high - 1] if low else np.concatenate(([_FAR], rows[i + 1, :high - 1]))
                row = np.minimum(row, before + np.where(fits, 0, RENAME) + TRUNCATED * (faults[i] == "t"))
            rows[i, low:high] = np.minimum.accumulate(row - steps[low:high]) + steps[low:high]

    def trace(self, i: int, r: int) -> str:
        """The least audit of the cheapest alignments from turn ``i`` with the last ``r`` roles."""
        rows, out = self.rows, []
        while i < len(self.roles) or r:
            here = rows[i, r]
            if i < len(self.roles) and rows[i + 1, r] + DELETE == here:
                out.append("D")
                i += 1
            elif r and rows[i, r - 1] + INSERT == here:
                out.append("I")
                r -= 1
            else:
                out.append("K" if self.roles[i] == (self.last if r % 2 else self.other) else "R")
                i, r = i + 1, r - 1
        return "".join(out)

    def cheapest(self, first: str, may_be_empty: bool) -> Path:
        """The best alignment with any string that begins with ``first``; also with none if that may be."""
        start = 1 if first == self.last else 0 if may_be_empty else 2
        costs = self.rows[0, start::2]
        least = costs.min(initial=_FAR)
        return int(least), min((self.trace(0, start + 2 * int(k)) for k in np.flatnonzero(costs == least)), default="") if least < _FAR else ""

    def after_system(self) -> Path:
        """The best alignment with a kept system turn and at least one role behind it."""
        start = 1 if self.last == "u" else 2
        found = [(i * DELETE + TRUNCATED * (self.faults[i] == "t") + int(self.rows[i + 1, r]), i, r)
                 for i in range(len(self.roles)) if self.roles[i] == "s" and self.faults[i] in ".t"
                 for r in [start + 2 * int(np.argmin(self.rows[i + 1, start::2]))] if self.rows[i + 1, start::2].size]
        least = min((cost for cost, *_ in found), default=_FAR)
        audits = ["D" * i + "K" + self.trace(i + 1, start + 2 * int(k)) for cost, i, r in found if cost == least < _FAR
                  for k in np.flatnonzero(self.rows[i + 1, start::2] == self.rows[i + 1, r])]
        return least, min(audits, default="")


@lru_cache(50_000)
def paths(roles: str, faults: str, begins: bool) -> list[tuple[str, str, int, str]]:
    """Cheapest edits of some turns for what stands before them and what they end with: (before, end, cost, audit).

    Both are ``u`` or ``a`` for those roles, ``s`` for a system turn alone, ``-`` for nothing yet.  A piece that
    ``begins`` a conversation has nothing before it.  ``roles`` holds s, u, a or x for each turn,
    ``faults`` b (blank), d (duplicate), t (truncated) or a dot.
    """
    found = []
    deleted = (DELETE * len(roles), "D" * len(roles))
    system = [(DELETE * (len(roles) - 1) + TRUNCATED * (f == "t"), "D" * i + "K" + "D" * (len(roles) - i - 1))
              for i, (r, f) in enumerate(zip(roles, faults, strict=True)) if r == "s" and f in ".t"]
    found += [("-", "-", *deleted), *[("-", "s", *min(system)) for _ in system[:1]]]
    if not begins:
        found.append(("s", "s", *deleted))
    for last in "ua":
        table = _Table(roles, faults, last)
        plain = table.cheapest("u", False)
        found.append(("-", last, *min(plain, table.after_system())))
        if not begins:
            found.append(("s", last, *plain))
            found.append(("a", last, *table.cheapest("u", last == "a")))
            found.append(("u", last, *table.cheapest("a", last == "u")))
    return [x for x in found if x[2] < _FAR]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batched(rows: Iterator[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


_PATH = pa.schema([("conv_id", pa.int64()), ("piece", pa.int64()), ("before", pa.string()), ("last", pa.string()),
                   ("cost", pa.int64()), ("audit", pa.string()), ("roles", pa.string())])
_REPAIR = pa.schema([("conv_id", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("illegal", pa.int64())])
_EDIT = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("position", pa.int64()), ("new_role", pa.string())])


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All paths of each piece; its roles travel with the first one."""
    def each() -> Iterator[tuple]:
        for row in _rows(batches):
            roles, faults = row["turns"][::2], row["turns"][1::2]
            for k, path in enumerate(paths(roles, faults, row["piece"] == 0)):
                yield row["conv_id"], row["piece"], *path, None if k else roles
    return _batched(each(), _PATH)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cheapest way through all pieces of each conversation; rows arrive by conversation and piece."""
    def each() -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), lambda r: r["conv_id"]):
            ways: dict[str, Path] = {"-": (0, "")}
            illegal, before = 0, ""
            for _, piece in groupby(rows, lambda r: r["piece"]):
                longer: dict[str, Path] = {}
                for r in piece:
                    if r["roles"] is not None:
                        roles = before + r["roles"]
                        illegal += sum(roles[i:i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1))
                        before = roles[-1]
                    if r["before"] in ways:
                        cost, audit = ways[r["before"]]
                        way = cost + r["cost"], audit + r["audit"]
                        longer[r["last"]] = min(longer.get(r["last"], way), way)
                ways = longer
            yield conv_id, *min(ways[end] for end in "-a" if end in ways), illegal
    return _batched(each(), _REPAIR)


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that each audit leaves: the place they come from, if any, and their new role, if they get one."""
    def each() -> Iterator[tuple]:
        for row in _rows(batches):
            audit, place, position = row["audit"], 0, 0
            rest = len(audit) - audit.count("D")
            for edit in audit:
                place += edit != "I"
                if edit == "D":
                    continue
                role = None if edit == "K" else "user" if rest % 2 == 0 else "assistant"
                position, rest = position + 1, rest - 1
                yield row["conv_id"], None if edit == "I" else place, position, role
    return _batched(each(), _EDIT)


def repair_conversations(turns: DataFrame, piece_turns: int = PIECE_TURNS) -> Repairs:
    """Repair ``turns`` (conv_id, turn, role, text) at least cost.

    ``turns`` of the result: conv_id, position, role, text.  ``reports``: conv_id, gaps (missing turn numbers), blank,
    duplicate and truncated turns, illegal (neighbours out of order), cost, and audit, the edits' initials: Keep,
    Rerole, Delete, Insert.  Turns go by number, null first, then by a hash of their contents.  Blank turns and those
    with the role and text of an earlier one are deleted; texts that don't end with a full stop, question or
    exclamation mark are truncated and dear to keep.  A null role or text is empty, and a null conv_id is left out.  Roles
    count by their first letter.  Further columns are ignored.
    """
    checkpoint_root(turns.sparkSession)
    same = ["conv_id", "_h1", "_h2"]
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumns({"_h1": F.xxhash64("role", "text"), "_h2": F.xxhash64(F.lit(1), "text", "role")})
    placed = number_within(rows, "conv_id", ["turn", "_h1", "_h2"], "place").checkpoint()

    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    narrow = placed.select(*same, "turn", "place", F.substring("role", 1, 1).alias("_role"), last.alias("_last"))
    firsts = narrow.groupBy(*same).agg(F.min("place").alias("_first"))
    fault = F.when(F.col("_last") == "", "b").when(F.col("place") > F.col("_first"), "d").when(
        F.col("_last").isin(".", "!", "?"), ".").otherwise("t")
    marked = narrow.join(firsts, same).select(
        "conv_id", "turn", "place", fault.alias("fault"), F.when(F.col("_role").isin("s", "u", "a"), F.col("_role")).otherwise("x").alias("_role")).checkpoint()

    piece = F.floor((F.col("place") - 1) / piece_turns).alias("piece")
    letters = F.array_sort(F.collect_list(F.struct("place", F.concat("_role", "fault").alias("letters"))))
    pieces = marked.groupBy("conv_id", piece).agg(F.array_join(letters["letters"], "").alias("turns"))
    by = ["conv_id", "piece"]
    schema = "conv_id long, piece long, before string, last string, cost long, audit string, roles string"
    ways = pieces.mapInArrow(_aligned, schema).repartition("conv_id").sortWithinPartitions(*by)
    repaired = ways.mapInArrow(_joined, "conv_id long, cost long, audit string, illegal long").checkpoint()

    count = lambda letter, name: F.count_if(F.col("fault") == letter).alias(name)
    per_turn = marked.groupBy("conv_id", "turn").agg(count("b", "b"), count("d", "d"), count("t", "t"))
    numbers = per_turn.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"),
        F.sum("b").alias("blank"), F.sum("d").alias("duplicate"), F.sum("t").alias("truncated"))
    reports = numbers.join(repaired, "conv_id").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    edits = repaired.select("conv_id", "audit").mapInArrow(_edits, "conv_id long, place long, position long, new_role string")
    texts = placed.select("conv_id", "place", "role", "text")
    left = edits.join(texts, ["conv_id", "place"], "left").select(
        "conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return Repairs(left, reports)
