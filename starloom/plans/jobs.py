"""Self-contained jobs over a folder of source collections.

Each job takes the Spark session and the folder holding the nine collections,
loads into a fresh warehouse of its own (under the session's job warehouse root)
and returns the stored result read back, so what it returns is what a later
reader of the warehouse sees.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import hospital
from starloom.plans.loads import (
    load_calendar_dimensions,
    load_dimension_group,
    load_dimensions,
    load_facts,
    load_warehouse,
    report,
)
from starloom.session import new_job_folder
from starloom.sources.documents import SourceCatalog
from starloom.sources.warehouse import Warehouse
from starloom.specs import DimensionSpec, FactSpec


def fresh_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """An empty Parquet warehouse of the hospital model in a new folder under the job warehouse root."""
    return Warehouse(new_job_folder(spark, label), schemas=dict(hospital.TABLE_SCHEMAS))


def stored(spark: SparkSession, warehouse: Warehouse, table: str) -> DataFrame:
    df = warehouse.read(spark, table)
    if df is None:
        raise RuntimeError(f"table {table} was not stored")
    return df


def dimension_job(spark: SparkSession, source_dir: str, spec: DimensionSpec) -> DataFrame:
    """First load of one extracted dimension into an empty warehouse; the stored rows."""
    wh = fresh_warehouse(spark, spec.name)
    load_dimensions(spark, SourceCatalog(source_dir), wh, [spec.name])
    return stored(spark, wh, spec.name).select(*spec.output_columns)


def fact_job(spark: SparkSession, source_dir: str, spec: FactSpec, on_duplicate: str = "min_id") -> DataFrame:
    """Load the dimensions a fact uses, then the fact; the stored fact rows."""
    wh = fresh_warehouse(spark, spec.name)
    sources = SourceCatalog(source_dir)
    load_dimensions(spark, sources, wh, sorted({c.dimension for c in spec.lookups}))
    load_facts(spark, sources, wh, [spec.name], on_duplicate=on_duplicate)
    return stored(spark, wh, spec.name).select(*spec.output_columns)


def patient_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients from treatment records, keyed by patient code."""
    return dimension_job(spark, source_dir, hospital.PATIENT)


def department_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departments from merged order headers, keyed by department name."""
    return dimension_job(spark, source_dir, hospital.DEPARTMENT)


def room_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rooms from merged order headers, keyed by room code."""
    return dimension_job(spark, source_dir, hospital.ROOM)


def doctor_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordering doctors from performed services, keyed by doctor code."""
    return dimension_job(spark, source_dir, hospital.DOCTOR)


def facility_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Care facilities from invoice headers, keyed by the code and name pair."""
    return dimension_job(spark, source_dir, hospital.FACILITY)


def service_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billable services from performed services, keyed by service name."""
    return dimension_job(spark, source_dir, hospital.SERVICE)


def gender_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Genders from treatment records."""
    return dimension_job(spark, source_dir, hospital.GENDER)


def record_type_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Medical record types from treatment records."""
    return dimension_job(spark, source_dir, hospital.RECORD_TYPE)


def receipt_type_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipt types from invoice headers, keyed by receipt type name."""
    return dimension_job(spark, source_dir, hospital.RECEIPT_TYPE)


def ingredient_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drug active ingredients from service orders, keyed by ingredient name."""
    return dimension_job(spark, source_dir, hospital.INGREDIENT)


def ethnicity_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ethnic groups from treatment records."""
    return dimension_job(spark, source_dir, hospital.ETHNICITY)


def service_type_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service types from performed services, keyed by type name."""
    return dimension_job(spark, source_dir, hospital.SERVICE_TYPE)


def procedure_type_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Procedure classes from procedure records, keyed by class name."""
    return dimension_job(spark, source_dir, hospital.PROCEDURE_TYPE)


def payment_method_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment methods from invoice headers, keyed by method name."""
    return dimension_job(spark, source_dir, hospital.PAYMENT_METHOD)


def payer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payer categories from merged order headers, keyed by payer name."""
    return dimension_job(spark, source_dir, hospital.PAYER)


def unit_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units of measure from service orders."""
    return dimension_job(spark, source_dir, hospital.UNIT)


def service_group_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service groups from merged order headers."""
    return dimension_job(spark, source_dir, hospital.SERVICE_GROUP)


def status_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order statuses from service orders."""
    return dimension_job(spark, source_dir, hospital.STATUS)


def disposition_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Examination dispositions from treatment records."""
    return dimension_job(spark, source_dir, hospital.DISPOSITION)


def discharge_mode_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discharge modes from treatment records."""
    return dimension_job(spark, source_dir, hospital.DISCHARGE_MODE)


def commune_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Communes from service orders, keyed by commune name."""
    return dimension_job(spark, source_dir, hospital.COMMUNE)


def district_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Districts from service orders, keyed by district code."""
    return dimension_job(spark, source_dir, hospital.DISTRICT)


def occupation_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occupations from treatment records, keyed by occupation name."""
    return dimension_job(spark, source_dir, hospital.OCCUPATION)


def admission_category_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admission categories from admission records."""
    return dimension_job(spark, source_dir, hospital.ADMISSION_CATEGORY)


def exit_diagnosis_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main diagnoses on leaving a department, from every stay of every treatment."""
    return dimension_job(spark, source_dir, hospital.EXIT_DIAGNOSIS)


def entry_diagnosis_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main diagnoses on entering a department, from every stay of every treatment."""
    return dimension_job(spark, source_dir, hospital.ENTRY_DIAGNOSIS)


def discharge_diagnosis_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main diagnoses at hospital discharge, from treatment records."""
    return dimension_job(spark, source_dir, hospital.DISCHARGE_DIAGNOSIS)


def service_order_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service orders as fact rows with fifteen resolved ids and split stamps."""
    return fact_job(spark, source_dir, hospital.SERVICE_ORDER)


def service_order_fact_every_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service order facts keeping every matching member of ambiguous lookups.

    Facility names match several (code, name) members, so orders repeat once per
    match, as loads without a smallest-id rule produce them; ids stay distinct.
    """
    return fact_job(spark, source_dir, hospital.SERVICE_ORDER, on_duplicate="fanout")


def invoice_line_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice lines as fact rows, with two department roles and order date and time ids."""
    return fact_job(spark, source_dir, hospital.INVOICE_LINE)


def lab_test_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lab test orders as fact rows, with sync and order date and time ids."""
    return fact_job(spark, source_dir, hospital.LAB_TEST)


def treatment_stay_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Department stays (exploded from treatment records) as fact rows."""
    return fact_job(spark, source_dir, hospital.TREATMENT_STAY)


# -- warehouse runs -------------------------------------------------------------------
def dimension_group_1(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load dimension group 1 (departments, rooms, doctors, facilities, services, genders, payment methods)."""
    return load_dimension_group(spark, SourceCatalog(source_dir), fresh_warehouse(spark, "group_1"), 1)


def dimension_group_2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load dimension group 2 (occupations, admission categories and the three diagnoses)."""
    return load_dimension_group(spark, SourceCatalog(source_dir), fresh_warehouse(spark, "group_2"), 2)


def dimension_group_4(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load dimension group 4 (patients, record, receipt, service and procedure types, ingredients, ethnicities)."""
    return load_dimension_group(spark, SourceCatalog(source_dir), fresh_warehouse(spark, "group_4"), 4)


def dimension_group_5(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load dimension group 5 (payers, units, service groups, statuses, dispositions, discharge modes, communes, districts)."""
    return load_dimension_group(spark, SourceCatalog(source_dir), fresh_warehouse(spark, "group_5"), 5)


def fact_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store calendar, clock and all dimensions, then load the four facts; rows appended per fact."""
    sources = SourceCatalog(source_dir)
    wh = fresh_warehouse(spark, "load_fact_tables")
    load_calendar_dimensions(spark, wh)
    load_dimensions(spark, sources, wh, list(hospital.DIMENSIONS))
    return report(spark, load_facts(spark, sources, wh))


def warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole warehouse load into an empty warehouse; rows appended per table."""
    return load_warehouse(spark, SourceCatalog(source_dir), fresh_warehouse(spark, "load_warehouse"))


def warehouse_rerun(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole load run twice over unchanged sources; what the second run appended (nothing)."""
    sources = SourceCatalog(source_dir)
    wh = fresh_warehouse(spark, "rerun_warehouse_load")
    load_warehouse(spark, sources, wh)
    return load_warehouse(spark, sources, wh)


def warehouse_in_database(spark: SparkSession, source_dir: str, url: str | None = None) -> DataFrame:
    """The whole warehouse load into database tables over JDBC; rows appended per table.

    Without ``url`` an embedded in-memory Derby database of this process is used;
    on a cluster pass the URL of the shared warehouse database.
    """
    url = url or f"jdbc:derby:memory:starloom_{uuid.uuid4().hex[:12]};create=true"
    return load_warehouse(spark, SourceCatalog(source_dir), Warehouse(url, kind="jdbc"))
