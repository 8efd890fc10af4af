import os
import tempfile

from quarry.__main__ import main
from quarry.jobs import JOBS
from quarry.plans import logs


def test_runs_a_job_by_name(spark, data_dir, capsys):
    assert main(["--list"]) == 0
    assert "log_404_top_endpoints" in capsys.readouterr().out.split()
    root = os.path.join(data_dir, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="quarry-cli-"), "result")
    assert main(["log_404_top_endpoints", "--root", root, "--out", out]) == 0
    written = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert written == sorted(tuple(r) for r in logs.log_404_top_endpoints(spark, root).collect())


def test_registry_names_are_jobs():
    assert len(JOBS) > 70 and all(callable(job) for job in JOBS.values())
