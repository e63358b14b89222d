"""Joins of a large fact side against a keyed lookup side.

The lookup side (one row per key: a study's model, a catalogue row, a status
flag) is broadcast only after its size (exact row count times row width) has been checked against a bound;
above the bound the join shuffles both sides and adaptive execution splits
partitions of a hot key on the large side (``spark.sql.adaptive.skewJoin``),
since a one-row-per-key lookup side never needs splitting itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curvematch.sources.tables import CANDIDATES

# Size up to which a lookup side is broadcast.  Every broadcast passes through the driver, and a job that fits and labels
# twice sends its catalogue four times.  A session can lower or raise the size with the setting below.
MAX_BROADCAST_BYTES = 40_000_000
BROADCAST_BYTES_CONF = "curvematch.maxBroadcastBytes"


class Materialized:
    """A checkpointed DataFrame together with its exact row count."""

    def __init__(self, df: DataFrame, rows: int):
        self.df = df
        self.rows = rows


def materialize(df: DataFrame, rows_bound: int | None = None) -> Materialized:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder.

    Used for small derived tables (models, validated catalogues) that several
    later stages read, so they are computed once and survive executor loss.
    The row count of the checkpointed data is read back at once; it is what
    later broadcast decisions check.  When the caller already knows an upper
    bound on the rows (a filter of a counted table), that bound is used
    instead of counting again.
    """
    from curvematch.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    saved = df.checkpoint(eager=True)
    return Materialized(saved, rows_bound if rows_bound is not None else saved.count())


def broadcast_bound(df: DataFrame) -> int:
    """The session's size bound for broadcasting a lookup side, in bytes."""
    configured = df.sparkSession.conf.get(BROADCAST_BYTES_CONF, None)
    return int(configured) if configured is not None else MAX_BROADCAST_BYTES


def row_bytes(df: DataFrame) -> int:
    """Bytes of one row in a broadcast table: a word for each value and a few for the hash table.

    Arrays hold one value for each candidate; strings (curve names, statuses) are short.
    """
    words = {T.ArrayType: len(CANDIDATES) + 3, T.StringType: 4}
    return 8 * (4 + sum(words.get(type(f.dataType), 1) for f in df.schema.fields))


def lookup_join(big: DataFrame, lookup: DataFrame, on, how: str = "inner",
                lookup_rows: int | None = None) -> DataFrame:
    """Join ``big`` to a lookup side, broadcasting it only when its size is proven small.

    ``lookup_rows`` is the known row count of a materialized lookup side; one above the bound is always shuffled.
    Without it the join is left to the planner: adaptive execution measures
    the lookup side's shuffle output at run time and broadcasts it only when
    that measured size is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``.
    """
    if lookup_rows is None:
        return big.join(lookup, on, how)
    if lookup_rows * row_bytes(lookup) <= broadcast_bound(big):
        return big.join(F.broadcast(lookup), on, how)
    # compressed shuffle output may look small enough to the planner, which would then broadcast it after all
    return big.hint("merge").join(lookup, on, how)

