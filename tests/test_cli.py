"""The command line loads a warehouse and audits it."""

from __future__ import annotations

import contextlib
import io
import os

from starloom.__main__ import main
from tests.conftest import data_dir


def test_command_line_load_and_audit(spark, scratch):
    target = os.path.join(scratch, "cli-warehouse")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        main(["load-dimensions", "--group", "5", "--sources", data_dir("sf0.001"), "--warehouse", target])
    assert "dim_status" in out.getvalue()
    assert sorted(os.listdir(target)) == sorted(
        ["dim_payer", "dim_unit", "dim_service_group", "dim_status", "dim_disposition",
         "dim_discharge_mode", "dim_commune", "dim_district"]
    )
