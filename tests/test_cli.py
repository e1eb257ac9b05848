"""The command-line entry runs a job over a folder and writes its result."""

from __future__ import annotations

import os

from riskloom.__main__ import main


def test_cli_writes_job_output(spark, data_dir, tmp_path):
    out = str(tmp_path / "rate")
    main(["profiling.default_rate", os.path.join(data_dir, "sf0.001"), "--out", out])
    row = spark.read.parquet(out).first()
    assert row["applications"] > 0 and 0 <= row["default_rate"] <= 1
