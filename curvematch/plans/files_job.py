"""The whole job over three CSV files: one study, its catalogue and its test points.

``run_files`` loads and validates the files, stores the training rows and the
catalogue with ids, fits the four series, labels every test point, stores
the results and returns the match summary -- the same steps as the batch
job over study tables, for a single study given as files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvematch.functions.columns import SQRT2
from curvematch.operators.assign import label_points
from curvematch.operators.fit import Fit, fit_studies
from curvematch.operators.joins import Materialized
from curvematch.operators.reports import match_summary
from curvematch.plans.batch import ideal_function_rows, numbered_results, training_data_rows
from curvematch.sources.csv_files import load_csv
from curvematch.sources.storage import TableStore

STUDY_ID = 1
CATALOGUE_ID = 1


@dataclass
class FilesResult:
    store: TableStore
    fit: Fit
    summary: DataFrame


def run_files(spark: SparkSession, train_path: str, ideal_path: str, test_path: str,
              output_root: str, factor: float = SQRT2) -> FilesResult:
    train = load_csv(spark, train_path, "train").withColumn("study_id", F.lit(STUDY_ID).cast("bigint"))
    ideal = load_csv(spark, ideal_path, "ideal").withColumn("catalogue_id", F.lit(CATALOGUE_ID).cast("bigint"))
    test = load_csv(spark, test_path, "test")
    studies = spark.createDataFrame([(STUDY_ID, CATALOGUE_ID)], "study_id bigint, catalogue_id bigint")
    store = TableStore(spark, output_root)
    store.replace("training_data", training_data_rows(train))
    store.replace("ideal_functions", ideal_function_rows(ideal))
    fit = fit_studies(studies, train, ideal)
    points = test.select(
        F.monotonically_increasing_id().alias("point_id"), F.lit(STUDY_ID).cast("bigint").alias("study_id"),
        "x", "y", F.current_timestamp().alias("received_at"),
    )
    catalogue = Materialized(fit.inputs.catalogue, fit.inputs.catalogue_rows)
    store.replace("test_results", numbered_results(points, lambda rows: label_points(rows, fit.model(factor), catalogue)))
    return FilesResult(store, fit, match_summary(store.read("test_results")))
