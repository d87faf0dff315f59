"""The command-line runner writes a job's result."""

from __future__ import annotations

import os
import tempfile

from matchfold.__main__ import job_names, main


def test_cli_writes_a_job_result(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    assert main(["bets_rollup", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["MatchId", "TurnOver_SGD", "Winlost_SGD"]
    assert "head_to_head" in job_names()
