"""Find secrets in texts: known patterns, and strings that look random.

Known patterns are password-like assignments, access keys and long hexadecimal
strings.  Other long strings go through a battery of randomness tests.  The
string's encoding (hexadecimal, base 32, letters and digits, base 64) fixes its
alphabet.  Ordinary text repeats a few characters often, so the number of equal
character pairs gives the chance that ordinary text of this length is as
evenly spread (the chi-squared statistic, seen from the other side); a runs
test and the serial correlation then refuse counters, paddings and other
patterned strings.  How small that chance must be is set for each length class
by a false-discovery rate over all strings tested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvematch.llm.blocks import free_name, sent_if_small
from curvematch.session import checkpoint_root

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, group that holds the secret, and the least length of that group.  The order breaks ties.
PATTERNS = [("assign", ASSIGN, 2, 8), ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32)]
#: Shorter matches of the hex pattern are dropped anyway, so the search skips them from the start.
SEARCHED = {"hex": r"[0-9a-f]{32,}"}
RANDOM = "random"
LONG_STRING = r"[A-Za-z0-9+/_=-]{20,}"
FALSE_DISCOVERIES = 0.01
MOST_DEVIATIONS = 3.0
#: Encodings from the smallest alphabet up: pattern, characters, and the share of equal character
#: pairs in ordinary strings (letters of a natural language; for hexadecimal, twice that of random ones).
ENCODINGS = [(r"^([0-9a-f]+|[0-9A-F]+)$", 16, 0.125), (r"^[A-Z2-7]+=*$", 32, 0.065),
             (r"^[A-Za-z0-9]+$", 62, 0.065), (r"^.*$", 64, 0.065)]


def _matches(text: str, kind: str, pattern: str, group: int) -> Column:
    """All matches in order: kind, index, length of the gap before, length, and the value in ``group``."""
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    value = (lambda m: F.regexp_extract(m["found"], pattern, group)) if group else (lambda m: m["found"])
    return F.transform(F.filter(pairs, lambda m: m["found"].isNotNull()), lambda m, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("index"), F.length(m["gap"]).alias("gap"),
        F.length(m["found"]).alias("length"), value(m).alias("value")))


def _normal_tail(z: Column) -> Column:
    """P(Z <= z) of a normal variable, by the logistic approximation (within 0.0002)."""
    return 1 / (1 + F.exp(-F.least(F.lit(700.0), F.greatest(F.lit(-700.0), 1.5976 * z + 0.07056 * z * z * z))))


def _tested(strings: DataFrame) -> DataFrame:
    """Add ``chance`` (that ordinary text is as evenly spread) and ``patterned`` by the string's encoding."""
    pick = lambda field: F.coalesce(*[F.when(F.col("value").rlike(p), F.lit(float(v[field]))) for p, *v in ENCODINGS])
    n = F.col("length").cast("double")
    codes = F.transform(F.split("value", ""), F.ascii)
    equal = F.aggregate(F.array_distinct("codes"), F.lit(0.0), lambda total, c: total + F.pow(
        F.size(F.filter("codes", lambda x: x == c)).cast("double"), F.lit(2.0)))
    strings = strings.withColumn("codes", codes).withColumn("alphabet", pick(0)).withColumn("ordinary", pick(1))
    strings = strings.withColumn("equal", equal).withColumn("mean", F.aggregate(
        "codes", F.lit(0.0), lambda total, c: total + c) / n)
    chi = (F.col("alphabet") * F.col("equal") / n - n - F.col("alphabet") + 1) / F.sqrt(2 * F.col("alphabet") - 2)
    pairs = n * (n - 1) / 2
    coincide = (F.col("equal") - n) / 2
    expected = pairs * F.col("ordinary")
    strings = strings.withColumn("uneven", chi).withColumn(
        "chance", _normal_tail((coincide + 0.5 - expected) / F.sqrt(expected)))
    above = F.aggregate("codes", F.lit(0.0), lambda total, c: total + F.when(c > F.col("mean"), 1.0).otherwise(0.0))
    steps = F.arrays_zip(F.slice("codes", 1, F.size("codes") - 1).alias("a"), F.slice("codes", 2, F.size("codes")).alias("b"))
    changes = F.aggregate(steps, F.lit(0.0), lambda total, s: total + F.when(
        (s["a"] > F.col("mean")) != (s["b"] > F.col("mean")), 1.0).otherwise(0.0))
    products = F.aggregate(steps, F.lit(0.0), lambda total, s: total + (s["a"] - F.col("mean")) * (s["b"] - F.col("mean")))
    spread = F.aggregate("codes", F.lit(0.0), lambda total, c: total + (c - F.col("mean")) * (c - F.col("mean")))
    strings = strings.withColumn("above", above)
    runs = 2 * F.col("above") * (n - F.col("above")) / n
    strings = strings.withColumn("runs", (changes - runs) / F.sqrt(F.greatest(runs * (runs - 1) / (n - 1), F.lit(1.0))))
    strings = strings.withColumn("serial", products / F.greatest(spread, F.lit(1e-9)) * F.sqrt(n))
    patterned = F.greatest("uneven", F.abs("runs"), F.abs("serial")) > MOST_DEVIATIONS
    return strings.withColumn("patterned", patterned).drop(
        "codes", "alphabet", "ordinary", "equal", "mean", "above", "uneven", "runs", "serial")


def _discoveries(tested: DataFrame) -> DataFrame:
    """Keep strings whose chance passes the false-discovery threshold of their length class.

    Chances are counted by powers of two, so only a small table of counts is ranked.
    """
    tested = tested.withColumn("class", F.floor(2 * F.log2("length"))).withColumn(
        "level", F.floor(F.log2(F.greatest("chance", F.lit(1e-300)))).cast("int"))
    counts = tested.groupBy("class", "level").agg(F.count("*").alias("n"))
    passed = F.sum("n").over(Window.partitionBy("class").orderBy("level"))
    total = F.sum("n").over(Window.partitionBy("class"))
    limits = counts.withColumn("passed", passed).withColumn("total", total).where(
        F.pow(F.lit(2.0), F.col("level") + 1) <= FALSE_DISCOVERIES * F.col("passed") / F.col("total"))
    limits = limits.groupBy("class").agg(F.max("level").alias("limit"))
    return tested.join(limits, "class").where("level <= limit and not patterned").drop("class", "level", "limit", "chance", "patterned")


def find_secrets(documents: DataFrame) -> DataFrame:
    """One row for each document: doc_id, text_hash, spans (kind, start, end, by start, then kind as listed).

    Positions count code points from 0, ends exclusive.  Strings that merely look random are
    reported where no known pattern overlaps them.  A null text is empty and has no spans;
    rows equal in doc_id and text count once.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = [_matches("text", kind, SEARCHED.get(kind, pattern), group) for kind, pattern, group, _ in PATTERNS]
    matches = texts.select("doc_id", F.xxhash64("text").alias("text_hash"), F.concat(
        *parts, _matches("text", RANDOM, LONG_STRING, 0)).alias("all"))
    rows = matches.select("doc_id", "text_hash", F.inline_outer("all")).distinct().checkpoint()
    row = ["doc_id", "text_hash"]
    so_far = Window.partitionBy(*row, "kind").orderBy("index").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.where("kind is not null").withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far).cast("int"))
    placed = placed.withColumn("start", F.col("end") - F.col("length"))
    long_enough = F.lit(False)
    for kind, _, _, least in PATTERNS:
        long_enough = long_enough | ((F.col("kind") == kind) & (F.length("value") >= least))
    columns = [*row, "kind", "start", "end"]
    known = placed.where(long_enough).select(*columns)
    strings = placed.where(F.col("kind") == RANDOM).select(*columns, "length", "value")
    # ordinary words and paths are far too uneven to pass; they are tested and counted like all others
    random = _discoveries(_tested(strings)).select(*columns)

    kinds = F.array(*[F.lit(kind) for kind, *_ in PATTERNS], F.lit(RANDOM))
    every = known.unionByName(random).withColumn("rank", F.array_position(kinds, F.col("kind")).cast("int"))
    pattern_end = F.when(F.col("kind") != RANDOM, F.col("end"))
    pattern_start = F.when(F.col("kind") != RANDOM, F.col("start"))
    before = Window.partitionBy(*row).orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(*row).orderBy(F.desc("start"), F.desc("rank")).rowsBetween(Window.unboundedPreceding, 0)
    every = every.withColumn("_end", F.max(pattern_end).over(before)).withColumn("_start", F.min(pattern_start).over(after))
    clear = (F.coalesce("_end", F.lit(0)) <= F.col("start")) & (F.coalesce(F.col("_start") >= F.col("end"), F.lit(True)))
    every = every.where((F.col("kind") != RANDOM) | clear)
    spans = every.groupBy(*row).agg(F.array_sort(F.collect_list(F.struct("start", "rank", "end", "kind"))).alias("spans"))
    spans = spans.withColumn("spans", F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))
    empty = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    ids = rows.select(*row).distinct()
    joined = ids.join(spans, ids["doc_id"].eqNullSafe(spans["doc_id"]) & (ids["text_hash"] == spans["text_hash"]), "left")
    return joined.select(ids["doc_id"], ids["text_hash"], F.coalesce("spans", empty).alias("spans"))


def redact(documents: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """Replace every secret by ``mark``; ``n_chars``, if there, follows the text.

    All rows stay, repeated ones and those with a null or empty text too, and all columns whatever their names.
    """
    doc_id, text_hash, spans = (free_name(documents, name) for name in ("secret_id", "secret_hash", "secret_spans"))
    found = find_secrets(documents).where("size(spans) > 0").select(
        F.col("doc_id").alias(doc_id), F.col("text_hash").alias(text_hash), F.col("spans").alias(spans)).checkpoint()
    rows = documents.join(sent_if_small(found), (F.col("doc_id") == F.col(doc_id)) & (F.xxhash64("text") == F.col(text_hash)), "left")
    # the text between spans; spans may overlap, so each gap starts after the furthest end so far
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    step = lambda state, s: F.struct(
        F.greatest(state["at"], s["end"]).alias("at"),
        F.when(s["start"] >= state["at"], F.concat(state["out"], F.substring(
            F.col("text"), state["at"] + 1, s["start"] - state["at"]), F.lit(mark))).otherwise(state["out"]).alias("out"))
    clean = F.aggregate(spans, start, step, lambda state: F.concat(
        state["out"], F.substring(F.col("text"), state["at"] + 1, F.length("text"))))
    rows = rows.withColumn("text", F.when(F.col(spans).isNotNull(), clean).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        rows = rows.withColumn("n_chars", F.when(F.col(spans).isNotNull(), F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return rows.select(*documents.columns)
