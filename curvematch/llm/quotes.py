"""Turn mail-like messages that quote one another into conversations.

Lines that begin with ``>`` are quotes, one ``>`` for each level.  The lines of one level are one
passage.  A message is joined to the one it answers by a hash of all its quotes,
so equal short texts in different conversations stay apart.  These links are followed back to the
first message, so quotes may be much shorter than the conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvematch.llm.blocks import sent_if_small
from curvematch.session import checkpoint_root

MARKS = r"^(?:[ \t]*>)+[ \t]?"


def _passages(text: str) -> Column:
    """One entry for each quote level that has text, the writer's own lines (level 0) first."""
    lines = F.transform(F.split(F.col(text), "\r?\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), "[ \t]", "")).alias("level"),
        F.regexp_replace(line, MARKS, "").alias("line")))
    split = F.transform(F.array(lines), lambda all_lines: F.transform(
        F.array_sort(F.array_distinct(F.transform(all_lines, lambda x: x["level"]))),
        lambda level: F.struct(level.alias("level"), F.trim(F.array_join(F.transform(
            F.filter(all_lines, lambda x: x["level"] == level), lambda x: x["line"]), "\n")).alias("passage"))))
    return F.filter(F.flatten(split), lambda p: p["passage"] != "")


def _digest(passage: Column) -> Column:
    """Hash of a text in which case and the kind and number of blanks do not matter."""
    return F.sha2(F.lower(F.trim(F.regexp_replace(passage, r"\s+", " "))), 256)


def _key(digests: Column) -> Column:
    return F.unhex(F.md5(F.array_join(digests, "")))


def _once(value: Column) -> Column:
    """The value itself, computed once for each row however often later columns use it."""
    return F.explode(F.array(value))


def _links(chains: DataFrame) -> DataFrame:
    """The message that each one answers: chain, source, and level, the place of the source among its quotes.

    A source holds the same texts in the same order.  One that holds nothing else comes first; one
    with older quotes, which the answer has left out, counts if no other fits.  If no message fits all quotes,
    the newest are left out one by one, as their messages may be missing.
    """
    size = F.size("digests")
    held = chains.select("chain", F.inline(F.transform(F.sequence(F.lit(1), size), lambda n: F.struct(
        _key(F.slice("digests", 1, n)).alias("key")))))
    known = held.groupBy("key").agg(
        F.max(F.when(F.col("key") == F.col("chain"), F.col("chain"))).alias("whole"), F.min("chain").alias("least"), F.max("chain").alias("most"))
    known = known.select("key", F.coalesce("whole", F.when(F.col("least") == F.col("most"), F.col("least"))).alias("source"))
    wanted = chains.where(size > 1).select("chain", F.inline(F.transform(F.sequence(F.lit(1), size - 1), lambda level: F.struct(
        level.alias("level"), _key(F.slice("digests", level + 1, size)).alias("key")))))
    found = wanted.join(known.where("source is not null"), "key").where("source != chain")
    return found.groupBy("chain").agg(F.min(F.struct("level", "source")).alias("link")).select("chain", "link.*")


def _strides(links: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """``links`` without circles, and where 1, 2, 4, ... of them lead from each message (node, up).

    Messages that quote one another in a circle lose the link of one of them.
    """
    while True:
        strides: list[DataFrame] = []
        now = links.select(F.col("chain").alias("node"), F.col("source").alias("up"), F.col("source").alias("least")).checkpoint()
        while True:
            rows, closed = now.agg(F.count("*"), F.count_if(F.col("node") == F.col("least"))).first()
            if closed or not rows:
                break
            strides.append(now.drop("least"))
            ahead = now.select(F.col("node").alias("up"), F.col("up").alias("far"), F.col("least").alias("later"))
            now = now.join(sent_if_small(ahead), "up").select(
                "node", F.col("far").alias("up"), F.least("least", "later").alias("least")).checkpoint()
        if not closed:
            return links, strides
        links = links.join(now.where("node = least").select(F.col("node").alias("chain")), "chain", "left_anti").checkpoint()


def conversations(messages: DataFrame) -> DataFrame:
    """One row for each conversation: message_id of its last message, turns in the order of the replies.

    ``messages`` has message_id and text.  A turn has the message_id of the message that wrote it (the
    smallest, if several wrote the same after the same quotes; null if none is known) and its text as the
    answer quotes it.  A message that another one answers is not the last of a conversation.  Null
    and blank messages, and messages with quotes only, count for nothing; repeated rows count once.
    """
    checkpoint_root(messages.sparkSession)
    cut = messages.where("message_id is not null and text is not null").select("message_id", _once(_passages("text")).alias("passages"))
    cut = cut.where(F.get("passages", F.lit(0))["level"] == 0)
    cut = cut.withColumn("digests", _once(F.transform("passages", lambda p: _digest(p["passage"])))).withColumn("chain", _once(_key(F.col("digests"))))
    # hashes alone decide who answers whom; texts are cut again for the turns
    chains = cut.groupBy("chain").agg(F.min("message_id").alias("source_id"), F.min("digests").alias("digests")).checkpoint()
    links, strides = _strides(_links(chains).checkpoint())
    ids = chains.select(F.col("chain").alias("source"), "source_id")
    named = links.join(ids, "source").select("chain", "level", "source_id").checkpoint()
    # what each message adds to the conversation before its own text: its quotes back to the message it answers
    quotes = F.reverse(F.slice("passages", 2, F.coalesce("level", F.size("passages") - 1)))
    texts = cut.join(sent_if_small(named), "chain", "left").select(
        "chain", "message_id", F.get("passages", F.lit(0))["passage"].alias("text"),
        F.transform(quotes, lambda p, i: F.struct(F.when(i == 0, F.col("source_id")).alias("message_id"), p["passage"].alias("text"))).alias("before"))
    texts = texts.checkpoint()
    trail = chains.join(links.select(F.col("source").alias("chain")), "chain", "left_anti").select(
        F.col("chain").alias("last"), F.col("chain").alias("node"), F.lit(0).alias("steps"))
    for power, stride in reversed(list(enumerate(strides))):
        both = F.array(F.struct("node", "steps"), F.struct(F.col("up").alias("node"), (F.col("steps") + 2 ** power).alias("steps")))
        trail = trail.join(sent_if_small(stride), "node", "left").select("last", F.inline(F.filter(both, lambda x: x["node"].isNotNull())))
    added = texts.groupBy(F.col("chain").alias("node")).agg(F.min_by("before", "message_id").alias("before"))
    parts = trail.join(added, "node").groupBy(F.col("last").alias("chain")).agg(
        F.array_sort(F.collect_list(F.struct((-F.col("steps")).alias("order"), "before"))).alias("parts"))
    found = texts.select("chain", "message_id", "text").dropDuplicates(["chain", "message_id"]).join(parts, "chain")
    turns = F.concat(F.flatten(F.transform("parts", lambda x: x["before"])), F.array(F.struct("message_id", "text")))
    return found.select("message_id", turns.alias("turns")).select("message_id", F.size("turns").alias("n_turns"), "turns")
