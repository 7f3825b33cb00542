"""Run one job: ``python -m hirelake JOB TABLES_FOLDER [--out PATH] [--format parquet] [--show N]``.

With ``--out`` the result is written there (any Hadoop URI); otherwise the
first ``--show`` rows are printed.  Under ``spark-submit`` the cluster's
session and settings are used.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from hirelake.jobs import JOBS
from hirelake.session import RECOMMENDED_CONF


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="hirelake", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"hirelake-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = JOBS[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
