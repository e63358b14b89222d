"""Validation of curve tables: repeated rows, missing x and conflicting x.

A curve table (catalogue or training series) is keyed by an owner id and
``x``.  Exact repeated rows are harmless and count once; two *different* rows
for one ``x`` make the owner ambiguous, so it is rejected and fits nothing.
Rows compare with NULL equal to NULL and NaN equal to NaN, which is what
Spark's grouping does.

Everything is a chain of ``groupBy`` aggregations with map-side partial
aggregation, so a hot owner never lands whole in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvematch.functions.columns import curve_name, is_missing, nan_to_null
from curvematch.operators.joins import lookup_join
from curvematch.session import checkpoint_root
from curvematch.sources.tables import CANDIDATES, SERIES


@dataclass
class CurveTable:
    """A wide curve table with its owner column and value columns."""

    rows: DataFrame
    owner: str
    values: list[str]

    @cached_property
    def distinct_rows(self) -> DataFrame:
        """One row per distinct row, with ``n_copies``."""
        cols = [self.owner, "x", *self.values]
        return self.rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies"))

    def saved(self) -> CurveTable:
        """Checkpoint the distinct rows, so that checks and fits share one pass over the table."""
        checkpoint_root(self.rows.sparkSession)
        self.distinct_rows = self.distinct_rows.checkpoint()
        return self

    @cached_property
    def per_x(self) -> DataFrame:
        """One row per (owner, x): distinct versions and all rows carrying it."""
        return self.distinct_rows.groupBy(self.owner, "x").agg(
            F.count(F.lit(1)).alias("n_versions"),
            F.sum("n_copies").alias("n_rows"),
        )

    @cached_property
    def checks(self) -> DataFrame:
        """Per owner: n_rows, n_repeats, n_null_x, n_conflicts."""
        missing_x = is_missing("x")
        return self.per_x.groupBy(self.owner).agg(
            F.sum("n_rows").alias("n_rows"),
            (F.sum("n_rows") - F.sum("n_versions")).alias("n_repeats"),
            F.sum(F.when(missing_x, F.col("n_rows")).otherwise(F.lit(0))).alias("n_null_x"),
            F.count_if(~missing_x & (F.col("n_versions") > 1)).alias("n_conflicts"),
        )

    def usable_rows(self, accepted_owners: DataFrame, owners_bound: int | None = None) -> DataFrame:
        """Distinct rows of accepted owners with a usable x; NaN cells become NULL.

        After rejection of conflicting owners, (owner, x) is unique here.
        ``owners_bound`` is a known upper bound on the accepted owners' rows.
        """
        rows = self.distinct_rows.where(~is_missing("x"))
        rows = lookup_join(rows, accepted_owners.select(self.owner), self.owner, "left_semi",
                           lookup_rows=owners_bound)
        return rows.select(self.owner, "x", *[nan_to_null(c).alias(c) for c in self.values])


def catalogue_table(ideal_curves: DataFrame) -> CurveTable:
    return CurveTable(ideal_curves.select("catalogue_id", "x", *CANDIDATES), "catalogue_id", CANDIDATES)


def training_table(training_series: DataFrame) -> CurveTable:
    return CurveTable(training_series.select("study_id", "x", *SERIES), "study_id", SERIES)


def catalogue_validation(ideal_curves: DataFrame) -> DataFrame:
    """Per catalogue: row counts, repeats, missing x, conflicts and acceptance."""
    return check_catalogues(catalogue_table(ideal_curves))


def check_catalogues(catalogues: CurveTable) -> DataFrame:
    """:func:`catalogue_validation` of an already built table."""
    return catalogues.checks.select(
        "catalogue_id", "n_rows", "n_repeats", "n_null_x", "n_conflicts",
        (F.col("n_conflicts") == 0).alias("accepted"),
    )


def accepted_catalogues(ideal_curves: DataFrame) -> DataFrame:
    """Ids of catalogues present in ideal_curves and free of conflicts."""
    return catalogue_validation(ideal_curves).where("accepted").select("catalogue_id")


def training_validation(studies: DataFrame, training_series: DataFrame,
                        ideal_curves: DataFrame) -> DataFrame:
    """Per study in training_series: row checks, catalogue link check, acceptance."""
    return check_studies(studies, training_table(training_series), catalogue_validation(ideal_curves))


def check_studies(studies: DataFrame, training: CurveTable, catalogue_checks: DataFrame) -> DataFrame:
    """:func:`training_validation` from an already built table and the catalogues' checks."""
    checks = training.checks
    links = studies.select("study_id", "catalogue_id")
    ok_cats = catalogue_checks.where("accepted").select("catalogue_id")
    ok_links = links.join(ok_cats, "catalogue_id", "left_semi") \
        .select("study_id", F.lit(True).alias("catalogue_ok"))
    out = lookup_join(checks, ok_links, "study_id", "left")
    catalogue_ok = F.coalesce(F.col("catalogue_ok"), F.lit(False))
    return out.select(
        "study_id", "n_rows", "n_repeats", "n_null_x", "n_conflicts",
        catalogue_ok.alias("catalogue_ok"),
        ((F.col("n_conflicts") == 0) & catalogue_ok).alias("accepted"),
    )


def rejected_rows(rows: DataFrame, validation: DataFrame, owner: str) -> DataFrame:
    """Rows of owners that validation rejected, to be set aside in quarantine."""
    rejected = validation.where(~F.col("accepted")).select(owner)
    return lookup_join(rows, rejected, owner, "left_semi")


def empty_candidates(ideal_curves: DataFrame) -> DataFrame:
    """Candidates whose every cell in a catalogue is NULL or NaN, with the catalogue's row count."""
    usable = [F.count(nan_to_null(c)).alias(c) for c in CANDIDATES]
    per_cat = ideal_curves.groupBy("catalogue_id").agg(F.count(F.lit(1)).alias("n_rows"), *usable)
    cells = F.array(*[
        F.struct(F.lit(c).alias("candidate"), F.col(c).alias("n_usable")) for c in CANDIDATES
    ])
    return per_cat.select("catalogue_id", "n_rows", F.inline(cells)) \
        .where(F.col("n_usable") == 0) \
        .select("catalogue_id", "candidate", "n_rows")


def duplicate_candidates(ideal_curves: DataFrame) -> DataFrame:
    """Candidates equal, cell by cell, to an earlier candidate of the same catalogue.

    Equality treats NULL and NaN alike as missing; candidates with no usable
    value are left out.  Two passes, both linear in the catalogue:

    1. per catalogue and candidate, two order-independent fingerprints of its
       cells keyed by their row (XOR and a bounded sum of 64-bit hashes of
       (row hash, cell)); adding 0.0 turns -0.0 into 0.0, so equal columns always have equal fingerprints;
    2. only candidate pairs with equal fingerprints (normally just the true
       duplicates) are verified exactly, row by row, with ``bool_and``.
    """
    values = [nan_to_null(c).alias(c) for c in CANDIDATES]
    cleaned = ideal_curves.select("catalogue_id", "x", *values)
    row_hash = F.xxhash64(*[F.col(c) for c in ["catalogue_id", "x", *CANDIDATES]])
    keyed = cleaned.withColumn("_row", row_hash)
    aggs = []
    for k, c in enumerate(CANDIDATES, 1):
        cell = F.xxhash64(F.col("_row"), F.coalesce((F.col(c) + F.lit(0.0)).cast("string"), F.lit("<missing>")))
        aggs += [
            F.count(F.col(c)).alias(f"n_{k}"),
            F.bit_xor(cell).alias(f"x_{k}"),
            F.sum(F.pmod(cell, F.lit(1 << 30))).alias(f"s_{k}"),
        ]
    prints = keyed.groupBy("catalogue_id").agg(*aggs)
    per_candidate = prints.select("catalogue_id", F.inline(F.array(*[
        F.struct(F.lit(k).alias("k"), F.col(f"n_{k}").alias("n"),
                 F.col(f"x_{k}").alias("fx"), F.col(f"s_{k}").alias("fs"))
        for k in range(1, len(CANDIDATES) + 1)
    ]))).where(F.col("n") > 0)
    a = per_candidate.select("catalogue_id", F.col("k").alias("i"), "fx", "fs")
    b = per_candidate.select("catalogue_id", "k", "fx", "fs")
    suspects = a.join(b, ["catalogue_id", "fx", "fs"]).where(F.col("i") < F.col("k")) \
        .select("catalogue_id", "i", "k")
    cells = F.array(*[F.col(c) for c in CANDIDATES])
    rows = cleaned.select("catalogue_id", cells.alias("_vals"))
    checked = rows.join(suspects, "catalogue_id").groupBy("catalogue_id", "i", "k").agg(
        F.bool_and(F.element_at("_vals", F.col("i")).eqNullSafe(F.element_at("_vals", F.col("k"))))
        .alias("same")
    )
    return checked.where("same").groupBy("catalogue_id", "k").agg(F.min("i").alias("i")).select(
        "catalogue_id", curve_name(F.col("k")).alias("candidate"), curve_name(F.col("i")).alias("same_as")
    )


def series_coverage(training_series: DataFrame) -> DataFrame:
    """Per study and series: distinct rows, usable, NULL and NaN values."""
    distinct = training_table(training_series).distinct_rows
    x_ok = ~is_missing("x")
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for s in SERIES:
        v = F.col(s)
        aggs += [
            F.count_if(x_ok & ~is_missing(v)).alias(f"u_{s}"),
            F.count_if(v.isNull()).alias(f"null_{s}"),
            F.count_if(F.isnan(v)).alias(f"nan_{s}"),
        ]
    per_study = distinct.groupBy("study_id").agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(s).alias("series"),
            F.col(f"u_{s}").alias("n_usable"),
            F.col(f"null_{s}").alias("n_null"),
            F.col(f"nan_{s}").alias("n_nan"),
        ) for s in SERIES
    ])
    return per_study.select("study_id", "n_rows", F.inline(rows)) \
        .select("study_id", "series", "n_rows", "n_usable", "n_null", "n_nan")


def grid_alignment_report(studies: DataFrame, training_series: DataFrame,
                          ideal_curves: DataFrame) -> DataFrame:
    """Per study in training_series: distinct usable training x and how many sit on its catalogue grid."""
    train_x = training_series.where(~is_missing("x")).select("study_id", "x").distinct()
    links = studies.select("study_id", "catalogue_id")
    grid = ideal_curves.where(~is_missing("x")).select("catalogue_id", "x").distinct() \
        .withColumn("_on_grid", F.lit(1))
    all_studies = training_series.select("study_id").distinct()
    linked = lookup_join(train_x, links, "study_id", "left")
    on_grid = lookup_join(linked, grid, ["catalogue_id", "x"], "left")
    per_study = on_grid.groupBy("study_id").agg(
        F.count(F.lit(1)).alias("n_x"),
        F.count("_on_grid").alias("n_on_grid"),
    )
    out = lookup_join(lookup_join(all_studies, links, "study_id", "left"), per_study, "study_id", "left")
    n_x = F.coalesce(F.col("n_x"), F.lit(0).cast("bigint"))
    n_on = F.coalesce(F.col("n_on_grid"), F.lit(0).cast("bigint"))
    return out.select("study_id", "catalogue_id", n_x.alias("n_x"), n_on.alias("n_on_grid"),
                      (n_x - n_on).alias("n_off_grid"))
