"""Command-line entry of the batch job.

    spark-submit faretrail/__main__.py TRIPS ZONES FORGET OUT_DIR [--preset intended|coded]

or ``python -m faretrail ...`` with PySpark installed. Prints one line per written report.
"""

from __future__ import annotations

import argparse
from dataclasses import replace

from pyspark.sql import SparkSession

from faretrail.config import PRESETS
from faretrail.plans.job import run_reports
from faretrail.sources.readers import InputPaths


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="faretrail", description=__doc__.splitlines()[0])
    parser.add_argument("trips", help="trip Parquet file or folder")
    parser.add_argument("zones", help="cell-to-zone lookup (CSV with header, or Parquet)")
    parser.add_argument("forget", help="forget list (CSV with header, or Parquet)")
    parser.add_argument("out_dir", help="folder for the reports")
    parser.add_argument("--preset", choices=sorted(PRESETS), default="intended")
    parser.add_argument("--start", help="first instant of the study period, such as '2015-01-15 00:00:00'")
    parser.add_argument("--end", help="last instant of the study period")
    args = parser.parse_args(argv)
    period = {"period_start": args.start, "period_end": args.end}
    config = replace(PRESETS[args.preset], **{k: v for k, v in period.items() if v})
    spark = SparkSession.builder.appName("faretrail").getOrCreate()
    written = run_reports(
        spark, InputPaths(args.trips, args.zones, args.forget), args.out_dir, config
    )
    for row in written.collect():
        print(f"{row.report}\t{row.rows}\t{row.path}")


if __name__ == "__main__":
    main()
