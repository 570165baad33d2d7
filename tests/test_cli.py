"""The command-line entry lists and runs analyses."""

from __future__ import annotations

import os
import tempfile

import pytest

from casebook.__main__ import analyses, main
from tests.conftest import data_dir


def test_lists_every_job():
    assert {"ranked_ledger", "points_upsert", "report"} <= set(analyses("loyalty"))
    assert "courier_scorecard" in analyses("delivery") and "delay_fit" in analyses("flights")


def test_writes_result_and_refuses_existing_path(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "routes")
    main(["flights", "route_delays", data_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main(["flights", "route_delays", data_dir("sf0.001"), "--out", out])
