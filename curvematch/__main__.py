"""Command line: ``python -m curvematch <job> ...``.

Jobs:
  files   --train T.csv --ideal I.csv --test P.csv --output DIR
          fit one study given as three CSV files, label its points, store the tables
  tables  --input DIR --output DIR
          the batch job over a folder of study tables
  uploads --input DIR --output DIR
          the batch job over raw CSV submissions (uploads, upload_lines)
  sql     --store DIR "SELECT ..."
          query the tables that an earlier job stored in DIR
"""

from __future__ import annotations

import argparse

from curvematch.plans import batch
from curvematch.plans.files_job import run_files
from curvematch.session import build_session
from curvematch.sources.storage import TableStore


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="curvematch")
    sub = parser.add_subparsers(dest="job", required=True)
    files = sub.add_parser("files")
    for name in ("train", "ideal", "test", "output"):
        files.add_argument(f"--{name}", required=True)
    for job in ("tables", "uploads"):
        p = sub.add_parser(job)
        p.add_argument("--input", required=True)
        p.add_argument("--output", required=True)
    query = sub.add_parser("sql")
    query.add_argument("--store", required=True)
    query.add_argument("query")
    args = parser.parse_args(argv)
    spark = build_session()
    if args.job == "files":
        result = run_files(spark, args.train, args.ideal, args.test, args.output)
        result.fit.best_fit().show(truncate=False)
        result.summary.show()
    elif args.job == "sql":
        TableStore(spark, args.store).sql(args.query).show(truncate=False)
    elif args.job == "tables":
        batch.fit_and_assign_run(spark, args.input, args.output).summary.show()
    else:
        out = batch.csv_submission_run(spark, args.input, args.output)
        batch.submission_summary(out).show()


if __name__ == "__main__":
    main()
