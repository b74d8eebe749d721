"""Facts repaired after their members arrived late."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starloom.operators.load import load_dimension, load_fact
from starloom.operators.repair import repair_lookups
from starloom.plans import hospital, jobs
from starloom.plans import reference_sql as ref
from starloom.plans.loads import load_dimensions
from starloom.sources.documents import SourceCatalog
from tests.conftest import assert_same_rows, data_dir, rows_of


@pytest.fixture(scope="module")
def loaded_early(spark):
    """Orders stored twice over in two files while only some patients were known; those patients' share, too."""
    sources, spec = SourceCatalog(data_dir("odd")), hospital.SERVICE_ORDER
    wh = jobs.fresh_warehouse(spark, "late_members")
    load_dimensions(spark, sources, wh, sorted({c.dimension for c in spec.lookups} - {"dim_patient"}))
    treatments = sources.read(spark, "treatments")
    load_dimension(spark, treatments.where(F.crc32("patient_code") % 3 > 0), hospital.PATIENT, wh)
    orders = sources.read(spark, spec.source, spec.source_paths())
    load_fact(spark, orders, spec, wh, hospital.DIMENSIONS)
    return sources, wh, orders


def test_late_patients_reach_stored_orders(spark, loaded_early):
    sources, wh, orders = loaded_early
    spec = hospital.SERVICE_ORDER
    before = {r[spec.id_column]: r for r in wh.read(spark, spec.name).collect()}
    assert repair_lookups(spark, orders, spec, wh, hospital.DIMENSIONS) == 0
    load_dimension(spark, sources.read(spark, "treatments"), hospital.PATIENT, wh)
    changed = repair_lookups(spark, orders, spec, wh, hospital.DIMENSIONS, ["patient_id"])
    after = {r[spec.id_column]: r for r in wh.read(spark, spec.name).collect()}
    assert after.keys() == before.keys() and changed == sum(after[i] != before[i] for i in before) > 0
    assert all(before[i].patient_id is None or after[i] == before[i] for i in before)
    # As many orders of each patient code as a fresh load gives; ids of late patients differ from a full first load.
    names = [c.name for c in spec.columns if c.name != "patient_id"]
    assert_same_rows(wh.read(spark, spec.name), "odd", ref.fact_sql(spec), names)
    patients = wh.read(spark, "dim_patient").select("patient_code", "patient_id")
    want = orders.join(patients, "patient_code", "left").groupBy("patient_id").count()
    assert rows_of(wh.read(spark, spec.name).groupBy("patient_id").count()) == rows_of(want)
    files = sorted(os.listdir(wh.table_path(spec.name)))
    assert repair_lookups(spark, orders, spec, wh, hospital.DIMENSIONS) == 0
    assert load_fact(spark, orders, spec, wh, hospital.DIMENSIONS) == 0
    assert sorted(os.listdir(wh.table_path(spec.name))) == files
