"""Command-line entry points for the study jobs.

    python -m moodweave ingest   --input DATA --output OUT
    python -m moodweave ingest   --input DATA --csv EXPORT --output OUT
    python -m moodweave profile  --input DATA --output OUT
    python -m moodweave clean    --input DATA --output OUT
    python -m moodweave classify --input CLEANED_TABLE --output OUT
    python -m moodweave archive  --input DATA --output OUT
    python -m moodweave explore  --input DATA --output OUT
    python -m moodweave study    --input DATA --output OUT

``DATA`` is a folder with ``readings.parquet``, ``variable_catalog.parquet``
and, for ``archive``, ``feature_export.parquet``.  With ``--csv`` the readings
come from CSV text, a file or a folder of files.  On a cluster, submit the
same module with ``spark-submit``; the session settings come from the cluster.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from moodweave.plans import jobs

JOBS = {
    "ingest": jobs.run_ingest,
    "profile": jobs.run_profiling,
    "clean": jobs.run_cleaning,
    "classify": jobs.run_classification,
    "archive": jobs.run_archive_classification,
    "explore": jobs.run_exploration,
    "study": jobs.run_study,
}


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="moodweave", description="Mood-study jobs on Spark")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True, help="input folder (or cleaned table for classify)")
    parser.add_argument("--output", required=True, help="output folder, created if missing")
    parser.add_argument("--csv", help="for ingest: the readings export as CSV text")
    args = parser.parse_args(argv)
    if args.csv and args.job != "ingest":
        parser.error("--csv goes with ingest only")
    if spark is None:
        from moodweave.session import build_session
        spark = build_session()
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        # The output lies where all machines reach it, so intermediate tables can lie beside it.
        spark.sparkContext.setCheckpointDir(f"{args.output.rstrip('/')}-work")
    result = (jobs.run_csv_ingest(spark, args.csv, args.input, args.output) if args.csv
              else JOBS[args.job](spark, args.input, args.output))
    result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
