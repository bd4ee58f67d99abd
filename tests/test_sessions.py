"""Jobs that store tables run again in a new process on the same warehouse."""

import os
import subprocess
import sys

import pytest

from tests.conftest import data_dir

RUN = """
import sys
from tickerlens.session import build_session
from tickerlens.plans import queries
from tickerlens.streaming import runs
folder, warehouse = sys.argv[1:3]
spark = build_session("local[4]", conf={"spark.sql.warehouse.dir": warehouse, "spark.sql.shuffle.partitions": "4", "spark.ui.showConsoleProgress": "false"})
for name in sys.argv[3:]:
    rows = getattr(queries if hasattr(queries, name) else runs, name)(spark, folder).collect()
    print("ROWS", name, len(rows), hash(tuple(sorted(map(str, rows)))))
"""
JOBS = ["reload_job_tables", "current_quotes_upsert", "load_listings_feed", "listing_history", "ticker_stats", "streaming_quote_upsert", "drop_job_objects"]


@pytest.fixture(scope="module")
def runs(tmp_path_factory):
    warehouse = str(tmp_path_factory.mktemp("warehouse"))
    command = [sys.executable, "-c", RUN, data_dir("sf0.001"), warehouse, *JOBS]
    env = os.environ | {"PYTHONHASHSEED": "0", "PYTHONPATH": os.pathsep.join([os.getcwd(), os.environ.get("PYTHONPATH", "")])}
    done = [subprocess.run(command, capture_output=True, text=True, env=env, timeout=600) for _ in range(2)]
    return warehouse, [(r.returncode, [x for x in r.stdout.splitlines() if x.startswith("ROWS")], r.stderr[-3000:]) for r in done]


def test_second_session_gives_the_same_rows(runs):
    _, (first, second) = runs
    assert first[0] == 0, first[2]
    assert second[0] == 0, second[2]
    assert len(first[1]) == len(JOBS) and first[1] == second[1]


def test_report_and_table_stay_small(runs):
    warehouse, _ = runs
    assert os.path.exists(os.path.join(warehouse, "reports", "ticker_stats", "_SUCCESS"))
    months = [files for folder, _, files in os.walk(os.path.join(warehouse, "current_quotes")) if "month=" in folder]
    assert months and max(sum(f.endswith(".parquet") for f in files) for files in months) == 1
