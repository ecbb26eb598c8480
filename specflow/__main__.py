"""Run one specflow job from the command line.

    python -m specflow JOB FOLDER [--output PATH] [--show N]

FOLDER holds the Parquet tables.  With --output the result is written there
as Parquet (an existing path is refused unless --replace is given);
otherwise the first N rows are shown.
The session comes from the environment (spark-submit settings or defaults).
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from specflow.jobs import JOBS
from specflow.session import tune


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="specflow", description="Run one specflow job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder", help="folder holding the Parquet tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--replace", action="store_true", help="replace an existing output path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = tune(SparkSession.builder.appName(f"specflow-{args.job}").getOrCreate())
    result = JOBS[args.job](spark, args.folder)
    if args.output:
        result.write.mode("overwrite" if args.replace else "errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
