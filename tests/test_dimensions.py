"""Every extracted dimension equals its reference SQL, ids included."""

from __future__ import annotations

import pytest

from starloom.plans import hospital, jobs
from starloom.plans import reference_sql as ref
from tests.conftest import assert_same_rows, data_dir

JOBS = {
    "dim_patient": (jobs.patient_dimension, ref.PATIENT_DIMENSION_SQL),
    "dim_department": (jobs.department_dimension, ref.DEPARTMENT_DIMENSION_SQL),
    "dim_room": (jobs.room_dimension, ref.ROOM_DIMENSION_SQL),
    "dim_doctor": (jobs.doctor_dimension, ref.DOCTOR_DIMENSION_SQL),
    "dim_facility": (jobs.facility_dimension, ref.FACILITY_DIMENSION_SQL),
    "dim_service": (jobs.service_dimension, ref.SERVICE_DIMENSION_SQL),
    "dim_gender": (jobs.gender_dimension, ref.GENDER_DIMENSION_SQL),
    "dim_record_type": (jobs.record_type_dimension, ref.RECORD_TYPE_DIMENSION_SQL),
    "dim_receipt_type": (jobs.receipt_type_dimension, ref.RECEIPT_TYPE_DIMENSION_SQL),
    "dim_ingredient": (jobs.ingredient_dimension, ref.INGREDIENT_DIMENSION_SQL),
    "dim_ethnicity": (jobs.ethnicity_dimension, ref.ETHNICITY_DIMENSION_SQL),
    "dim_service_type": (jobs.service_type_dimension, ref.SERVICE_TYPE_DIMENSION_SQL),
    "dim_procedure_type": (jobs.procedure_type_dimension, ref.PROCEDURE_TYPE_DIMENSION_SQL),
    "dim_payment_method": (jobs.payment_method_dimension, ref.PAYMENT_METHOD_DIMENSION_SQL),
    "dim_payer": (jobs.payer_dimension, ref.PAYER_DIMENSION_SQL),
    "dim_unit": (jobs.unit_dimension, ref.UNIT_DIMENSION_SQL),
    "dim_service_group": (jobs.service_group_dimension, ref.SERVICE_GROUP_DIMENSION_SQL),
    "dim_status": (jobs.status_dimension, ref.STATUS_DIMENSION_SQL),
    "dim_disposition": (jobs.disposition_dimension, ref.DISPOSITION_DIMENSION_SQL),
    "dim_discharge_mode": (jobs.discharge_mode_dimension, ref.DISCHARGE_MODE_DIMENSION_SQL),
    "dim_commune": (jobs.commune_dimension, ref.COMMUNE_DIMENSION_SQL),
    "dim_district": (jobs.district_dimension, ref.DISTRICT_DIMENSION_SQL),
    "dim_occupation": (jobs.occupation_dimension, ref.OCCUPATION_DIMENSION_SQL),
    "dim_admission_category": (jobs.admission_category_dimension, ref.ADMISSION_CATEGORY_DIMENSION_SQL),
    "dim_exit_diagnosis": (jobs.exit_diagnosis_dimension, ref.EXIT_DIAGNOSIS_DIMENSION_SQL),
    "dim_entry_diagnosis": (jobs.entry_diagnosis_dimension, ref.ENTRY_DIAGNOSIS_DIMENSION_SQL),
    "dim_discharge_diagnosis": (jobs.discharge_diagnosis_dimension, ref.DISCHARGE_DIAGNOSIS_DIMENSION_SQL),
}


def test_every_dimension_has_a_job():
    assert set(JOBS) == set(hospital.DIMENSIONS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_dimension_matches_reference(spark, name):
    job, sql = JOBS[name]
    df = job(spark, data_dir("odd"))
    assert tuple(df.columns) == hospital.DIMENSIONS[name].output_columns
    assert_same_rows(df, "odd", sql)


@pytest.mark.parametrize("name", ["dim_patient", "dim_facility", "dim_exit_diagnosis", "dim_commune"])
def test_dimension_matches_reference_at_scale(spark, name):
    job, sql = JOBS[name]
    assert_same_rows(job(spark, data_dir("sf0.01")), "sf0.01", sql)


def test_large_member_sets_take_the_distributed_numbering(spark, monkeypatch):
    import starloom.operators.load as load

    monkeypatch.setattr(load, "SINGLE_TASK_ROWS", 0)
    job, sql = JOBS["dim_patient"]
    assert_same_rows(job(spark, data_dir("odd")), "odd", sql)


@pytest.mark.parametrize("source", sorted({s.source for s in hospital.DIMENSIONS.values()}))
def test_fused_members_equal_one_aggregation_per_dimension(spark, source):
    from starloom.operators.load import dimension_members, fusable, fused_members, members_of
    from starloom.sources.documents import SourceCatalog

    df = SourceCatalog(data_dir("odd")).read(spark, source)
    specs = [s for s in hospital.DIMENSIONS.values() if s.source == source and fusable(s, df, with_attributes=True)]
    if not specs:
        pytest.skip("no text dimension")
    fused = fused_members(df, specs)
    for spec in specs:
        one = sorted(map(tuple, dimension_members(df, spec).collect()), key=str)
        shared = sorted(map(tuple, members_of(fused, spec).collect()), key=str)
        assert shared == one, spec.name
