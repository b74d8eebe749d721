"""Physical plans of the loads: native expressions only, no cartesian products,
no single-partition windows, pruned scans and broadcast lookups."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from starloom.operators.keys import number_rows
from starloom.operators.load import dimension_members, fact_source_rows, resolve_fact, stored_dimensions
from starloom.plans import hospital
from starloom.plans.jobs import fresh_warehouse
from starloom.plans.loads import load_dimensions
from starloom.sources.documents import SourceCatalog
from tests.conftest import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "Window")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def star(spark):
    sources = SourceCatalog(data_dir("sf0.01"))
    wh = fresh_warehouse(spark, "plans")
    load_dimensions(spark, sources, wh, list(hospital.DIMENSIONS))
    return sources, wh


@pytest.mark.parametrize("name", hospital.FACT_LOAD_ORDER)
def test_fact_load_plan(spark, star, name):
    sources, wh = star
    spec = hospital.FACTS[name]
    dims = stored_dimensions(spark, wh, sorted({c.dimension for c in spec.lookups}))
    grain = fact_source_rows(sources.read(spark, spec.source, spec.source_paths()), spec)
    numbered = number_rows(grain, spec.id_column)
    rows = resolve_fact(numbered.rows, spec, dims, hospital.DIMENSIONS,
                        extra={spec.id_column: F.col(spec.id_column)})
    text = plan_text(rows)
    for word in FORBIDDEN:
        assert word not in text, word
    assert text.count("BroadcastHashJoin") >= len(spec.lookups)
    assert "SortMergeJoin" not in text
    scan = text[text.index("Scan parquet"):]
    read_schema = scan[scan.index("ReadSchema:"):].splitlines()[0]
    assert "doc_id" not in read_schema


def test_dimension_members_plan(spark):
    src = SourceCatalog(data_dir("sf0.01"))
    text = plan_text(dimension_members(src.read(spark, "treatments", hospital.PATIENT.source_paths()), hospital.PATIENT))
    for word in FORBIDDEN:
        assert word not in text, word
    assert "stays" not in text.split("ReadSchema:")[1].splitlines()[0]
