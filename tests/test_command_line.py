"""The command line runs a named job and writes its rows."""

from __future__ import annotations

import os
import tempfile

import pytest

from dealerlake.__main__ import find_job, main


def test_job_writes_its_rows(spark, data_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "electric")
    main(["job", "electric_share_raw", "--input", os.path.join(data_dir, "sf0.001"), "--output", out])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0]["electric_cars_percentage"] is not None


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
