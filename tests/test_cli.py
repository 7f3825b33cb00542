"""The command-line runner knows every job and writes a result."""

import os

from hirelake.__main__ import main
from hirelake.jobs import JOBS


def test_every_job_takes_spark_and_a_folder():
    import inspect
    for name, fn in JOBS.items():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "root"], name


def test_runner_writes_result(spark, sf001, work_dir):
    out = os.path.join(work_dir, "top")
    main(["top_companies", sf001, "--out", out])
    assert spark.read.parquet(out).count() == 10
