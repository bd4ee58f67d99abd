"""The command line lists the analyses and writes one as tab-separated text."""

import os

from tickerlens.__main__ import main, runners
from tests.conftest import data_dir


def test_list_names_every_analysis(capsys):
    assert main(["list"]) == 0
    names = {line.split("\t")[0] for line in capsys.readouterr().out.splitlines()}
    assert {"ticker_stats", "sector_trend", "trend_groups", "streaming_ticker_stats"} <= names
    assert names == set(runners())


def test_run_writes_tsv(spark, scratch_dir):
    out = os.path.join(scratch_dir, "stats")
    assert main(["run", "ticker_stats", "--data", data_dir("sf0.001"), "--out", out]) == 0
    lines = [r.value for r in spark.read.text(out).collect()]
    assert lines and all(len(line.split("\t")) == 5 for line in lines)
