"""The hospital star schema: 27 extracted dimensions, calendar, clock and four facts.

Nine document collections of a provincial hospital network feed it. Codes and
names are free text and are never cleaned, so members compare as exact text and
lookups that miss (case or space variants, unknown or null values) give null ids.
"""

from __future__ import annotations

from pyspark.sql import types as T

from starloom.sources.schemas import COLLECTIONS
from starloom.specs import (
    COPY,
    DATE_TEXT,
    TIME_TEXT,
    DimensionSpec,
    FactSpec,
    copy,
    date_key_id,
    date_text,
    lookup,
    minute_time_id,
    time_key_id,
    time_text,
)


def _dim(name, source, columns, key, description, paths=None, explode=()):
    return DimensionSpec(
        name=name, source=source, columns=tuple(columns), key=tuple(key),
        id_column=name.removeprefix("dim_") + "_id", paths=dict(paths or {}),
        explode=tuple(explode), description=description,
    )


_STAYS = (("stays", "s"),)

PATIENT = _dim(
    "dim_patient", "treatments",
    ["patient_code", "family_name", "middle_name", "given_name", "age", "birth_date", "birth_year",
     "phone", "house_number", "nationality", "father_birth_year", "mother_birth_year", "id_card_date"],
    ["patient_code"], "patients",
)
DEPARTMENT = _dim("dim_department", "merged_orders", ["department_code", "department_name"], ["department_name"], "departments")
ROOM = _dim("dim_room", "merged_orders", ["room_code", "room_name"], ["room_code"], "rooms")
DOCTOR = _dim("dim_doctor", "services", ["doctor_code", "doctor_name"], ["doctor_code"], "ordering doctors")
FACILITY = _dim("dim_facility", "invoices", ["facility_code", "facility_name"], ["facility_code", "facility_name"], "care facilities")
SERVICE = _dim("dim_service", "services", ["service_code", "service_name"], ["service_name"], "billable services")
GENDER = _dim("dim_gender", "treatments", ["gender"], ["gender"], "genders")
RECORD_TYPE = _dim("dim_record_type", "treatments", ["record_type"], ["record_type"], "medical record types")
RECEIPT_TYPE = _dim("dim_receipt_type", "invoices", ["receipt_type_code", "receipt_type"], ["receipt_type"], "receipt types")
INGREDIENT = _dim("dim_ingredient", "service_orders", ["ingredient_code", "ingredient_name"], ["ingredient_name"], "drug active ingredients")
ETHNICITY = _dim("dim_ethnicity", "treatments", ["ethnicity"], ["ethnicity"], "ethnic groups")
SERVICE_TYPE = _dim("dim_service_type", "services", ["service_type_name", "service_type_code"], ["service_type_name"], "service types")
PROCEDURE_TYPE = _dim("dim_procedure_type", "procedures", ["procedure_type_code", "procedure_type"], ["procedure_type"], "procedure classes")
PAYMENT_METHOD = _dim("dim_payment_method", "invoices", ["payment_method_code", "payment_method"], ["payment_method"], "payment methods")
PAYER = _dim("dim_payer", "merged_orders", ["payer_code", "payer_name"], ["payer_name"], "payer categories")
UNIT = _dim("dim_unit", "service_orders", ["unit"], ["unit"], "units of measure")
SERVICE_GROUP = _dim("dim_service_group", "merged_orders", ["service_group"], ["service_group"], "service groups")
STATUS = _dim("dim_status", "service_orders", ["status"], ["status"], "order statuses")
DISPOSITION = _dim("dim_disposition", "treatments", ["disposition"], ["disposition"], "examination dispositions")
DISCHARGE_MODE = _dim("dim_discharge_mode", "treatments", ["discharge_mode"], ["discharge_mode"], "discharge modes")
COMMUNE = _dim("dim_commune", "service_orders", ["commune_code", "commune_name"], ["commune_name"], "communes")
DISTRICT = _dim("dim_district", "service_orders", ["district_code", "district_name"], ["district_code"], "districts")
OCCUPATION = _dim("dim_occupation", "treatments", ["occupation_code", "occupation_name"], ["occupation_name"], "occupations")
ADMISSION_CATEGORY = _dim("dim_admission_category", "admissions", ["admission_category"], ["admission_category"], "admission categories")
EXIT_DIAGNOSIS = _dim(
    "dim_exit_diagnosis", "treatments", ["exit_diagnosis"], ["exit_diagnosis"],
    "main diagnoses on leaving a department", paths={"exit_diagnosis": "s.exit_diagnosis"}, explode=_STAYS,
)
ENTRY_DIAGNOSIS = _dim(
    "dim_entry_diagnosis", "treatments", ["entry_diagnosis"], ["entry_diagnosis"],
    "main diagnoses on entering a department", paths={"entry_diagnosis": "s.entry_diagnosis"}, explode=_STAYS,
)
DISCHARGE_DIAGNOSIS = _dim(
    "dim_discharge_diagnosis", "treatments", ["discharge_diagnosis"], ["discharge_diagnosis"],
    "main diagnoses at hospital discharge",
)

DIMENSIONS: dict[str, DimensionSpec] = {
    d.name: d
    for d in [
        PATIENT, DEPARTMENT, ROOM, DOCTOR, FACILITY, SERVICE, GENDER, RECORD_TYPE, RECEIPT_TYPE,
        INGREDIENT, ETHNICITY, SERVICE_TYPE, PROCEDURE_TYPE, PAYMENT_METHOD, PAYER, UNIT,
        SERVICE_GROUP, STATUS, DISPOSITION, DISCHARGE_MODE, COMMUNE, DISTRICT, OCCUPATION,
        ADMISSION_CATEGORY, EXIT_DIAGNOSIS, ENTRY_DIAGNOSIS, DISCHARGE_DIAGNOSIS,
    ]
}

# Dimension groups loaded together, each sharing its source scans.
DIMENSION_GROUPS: dict[int, tuple[str, ...]] = {
    1: ("dim_department", "dim_room", "dim_doctor", "dim_facility", "dim_service", "dim_gender", "dim_payment_method"),
    2: ("dim_occupation", "dim_admission_category", "dim_exit_diagnosis", "dim_entry_diagnosis", "dim_discharge_diagnosis"),
    4: ("dim_patient", "dim_record_type", "dim_receipt_type", "dim_ingredient", "dim_ethnicity", "dim_service_type", "dim_procedure_type"),
    5: ("dim_payer", "dim_unit", "dim_service_group", "dim_status", "dim_disposition", "dim_discharge_mode", "dim_commune", "dim_district"),
}

CALENDAR = "dim_date"
CLOCK = "dim_time"

SERVICE_ORDER = FactSpec(
    name="fact_service_order",
    source="service_orders",
    id_column="service_order_id",
    description="one ordered service",
    columns=(
        lookup("district_id", "district_code", "dim_district", "district_code"),
        lookup("patient_id", "patient_code", "dim_patient", "patient_code"),
        lookup("unit_id", "unit", "dim_unit", "unit"),
        lookup("record_type_id", "record_type", "dim_record_type", "record_type"),
        lookup("facility_id", "facility_name", "dim_facility", "facility_name", unique=False),
        lookup("service_id", "service_name", "dim_service", "service_name"),
        lookup("payer_id", "payer_name", "dim_payer", "payer_name"),
        lookup("ordering_department_id", "department_name", "dim_department", "department_name"),
        lookup("service_type_id", "service_type_name", "dim_service_type", "service_type_name"),
        lookup("occupation_id", "occupation_name", "dim_occupation", "occupation_name"),
        lookup("service_group_id", "service_group", "dim_service_group", "service_group"),
        lookup("ordering_room_id", "room_code", "dim_room", "room_code"),
        lookup("status_id", "status", "dim_status", "status"),
        lookup("ingredient_id", "ingredient_name", "dim_ingredient", "ingredient_name"),
        date_key_id("sync_date_id", "synced_at"),
        copy("insurer_paid"),
        copy("copay"),
        copy("insured_price"),
        copy("service_price"),
        copy("insurer_approval_date"),
        copy("accounting_approval_date"),
        copy("quantity"),
        copy("line_total"),
        copy("insurer_rate"),
        copy("strength"),
        date_text("order_date", "ordered_at"),
        time_text("order_time", "ordered_at"),
        date_text("result_date", "resulted_at"),
        time_text("result_time", "resulted_at"),
        date_text("sample_date", "sampled_at"),
        time_text("sample_time", "sampled_at"),
    ),
)

INVOICE_LINE = FactSpec(
    name="fact_invoice_line",
    source="invoice_lines",
    id_column="invoice_line_id",
    description="one billed line",
    columns=(
        lookup("facility_id", "facility_code", "dim_facility", "facility_code", unique=False),
        lookup("service_id", "service_name", "dim_service", "service_name"),
        lookup("unit_id", "unit", "dim_unit", "unit"),
        lookup("ordering_department_id", "department_name", "dim_department", "department_name"),
        lookup("collecting_department_id", "collecting_department_name", "dim_department", "department_name"),
        lookup("service_group_id", "service_group", "dim_service_group", "service_group"),
        lookup("payer_id", "payer_name", "dim_payer", "payer_name"),
        lookup("record_type_id", "record_type", "dim_record_type", "record_type"),
        date_key_id("order_date_id", "ordered_at"),
        minute_time_id("order_time_id", "ordered_at"),
        *[copy(m) for m in (
            "amount", "service_price", "insured_price", "unit_price", "insurer_rate", "benefit_level",
            "quantity", "line_total", "patient_paid", "copay", "insurer_paid", "waived", "consumables_cost",
        )],
    ),
)

LAB_TEST = FactSpec(
    name="fact_lab_test",
    source="lab_tests",
    id_column="lab_test_id",
    description="one laboratory test order",
    columns=(
        date_key_id("sync_date_id", "synced_at"),
        time_key_id("sync_time_id", "synced_at"),
        date_key_id("order_date_id", "ordered_at"),
        minute_time_id("order_time_id", "ordered_at"),
        lookup("service_type_id", "service_type_code", "dim_service_type", "service_type_code", unique=False),
        lookup("record_type_id", "record_type", "dim_record_type", "record_type"),
        lookup("facility_id", "facility_name", "dim_facility", "facility_name", unique=False),
        lookup("ordering_room_id", "room_code", "dim_room", "room_code"),
        lookup("department_id", "department_code", "dim_department", "department_code", unique=False),
        lookup("payer_id", "payer_name", "dim_payer", "payer_name"),
        lookup("status_id", "status", "dim_status", "status"),
        copy("service_price"),
    ),
)

TREATMENT_STAY = FactSpec(
    name="fact_treatment_stay",
    source="treatments",
    id_column="treatment_stay_id",
    explode=("stays", "s"),
    description="one department stay of a treatment record",
    columns=(
        lookup("discharge_diagnosis_id", "discharge_diagnosis", "dim_discharge_diagnosis", "discharge_diagnosis"),
        date_key_id("sync_date_id", "synced_at"),
        lookup("patient_id", "patient_code", "dim_patient", "patient_code"),
        lookup("department_id", "s.department_name", "dim_department", "department_name"),
        lookup("room_id", "s.room_name", "dim_room", "room_name", unique=False),
        date_text("entry_date", "s.entered_at"),
        time_text("entry_time", "s.entered_at"),
        date_text("exit_date", "s.exited_at"),
        time_text("exit_time", "s.exited_at"),
        lookup("admission_category_id", "s.admission_category", "dim_admission_category", "admission_category"),
        lookup("record_type_id", "s.record_type", "dim_record_type", "record_type"),
        lookup("disposition_id", "s.disposition", "dim_disposition", "disposition"),
        date_text("received_date", "received_at"),
        time_text("received_time", "received_at"),
        copy("transfer_requested", "s.transfer_requested"),
        date_text("transfer_date", "s.transferred_at"),
        time_text("transfer_time", "s.transferred_at"),
        date_text("death_date", "s.died_at"),
        time_text("death_time", "s.died_at"),
        copy("died", "s.died"),
        copy("pregnancies", "s.pregnancies"),
        copy("children_per_birth", "s.children_per_birth"),
        copy("last_period_date", "s.last_period_date"),
        copy("due_date", "s.due_date"),
        copy("delivery_prognosis", "s.delivery_prognosis"),
        copy("from_date", "s.from_date"),
        copy("to_date", "s.to_date"),
        lookup("gender_id", "gender", "dim_gender", "gender"),
        lookup("facility_id", "facility_code", "dim_facility", "facility_code", unique=False),
        lookup("occupation_id", "occupation_code", "dim_occupation", "occupation_code", unique=False),
        lookup("district_id", "district_name", "dim_district", "district_name", unique=False),
        copy("emergency_surgery"),
        copy("arv_start_date"),
        copy("inh_start_date"),
        copy("tb_start_date"),
        copy("arv_drug_start_date"),
        copy("next_visit_date"),
        copy("queue_ticket_date"),
        copy("dispense_date"),
        copy("discharge_date"),
        copy("admission_date"),
        lookup("status_id", "status", "dim_status", "status"),
    ),
)

FACTS: dict[str, FactSpec] = {f.name: f for f in [SERVICE_ORDER, INVOICE_LINE, LAB_TEST, TREATMENT_STAY]}

# Order of the fact loads: service orders alongside the chain invoice lines,
# lab tests, treatment stays (the facts are independent once dimensions exist).
FACT_LOAD_ORDER = ("fact_service_order", "fact_invoice_line", "fact_lab_test", "fact_treatment_stay")

COLLECTION_NAMES = (
    "treatments", "service_orders", "invoice_lines", "lab_tests", "merged_orders",
    "services", "invoices", "procedures", "admissions",
)


# -- stored table layouts ----------------------------------------------------------
def _path_type(schema: T.StructType, path: str) -> T.DataType:
    head, _, rest = path.partition(".")
    dtype = schema[head].dataType
    if not rest:
        return dtype
    if isinstance(dtype, T.ArrayType):
        dtype = dtype.elementType
    return _path_type(dtype, rest)


def dimension_schema(spec: DimensionSpec) -> T.StructType:
    """Stored layout of an extracted dimension: its columns, then the bigint id."""
    source = COLLECTIONS[spec.source]
    fields = [T.StructField(c, _path_type(source, spec.source_paths()[i]), True) for i, c in enumerate(spec.columns)]
    return T.StructType(fields + [T.StructField(spec.id_column, T.LongType(), True)])


def fact_schema(spec: FactSpec) -> T.StructType:
    """Stored layout of a fact: its columns in order, then the bigint row id."""
    source = COLLECTIONS[spec.source]
    paths = dict(zip([c.name for c in spec.columns], _fact_paths(spec)))
    fields = []
    for c in spec.columns:
        if c.kind == COPY:
            dtype = _path_type(source, paths[c.name])
        elif c.kind in (DATE_TEXT, TIME_TEXT):
            dtype = T.StringType()
        else:
            dtype = T.LongType()
        fields.append(T.StructField(c.name, dtype, True))
    return T.StructType(fields + [T.StructField(spec.id_column, T.LongType(), True)])


def _fact_paths(spec: FactSpec) -> list[str]:
    out = []
    for c in spec.columns:
        head, _, rest = c.source.partition(".")
        out.append(f"{spec.explode[0]}.{rest}" if spec.explode and head == spec.explode[1] else c.source)
    return out


CALENDAR_SCHEMA = T.StructType([
    T.StructField("date_key", T.StringType(), True), T.StructField("date_id", T.LongType(), True),
    T.StructField("day", T.StringType(), True), T.StructField("month", T.StringType(), True),
    T.StructField("year", T.StringType(), True),
])
CLOCK_SCHEMA = T.StructType([
    T.StructField("time_key", T.StringType(), True), T.StructField("time_id", T.LongType(), True),
    T.StructField("hour", T.StringType(), True),
])

# Layout of every warehouse table, so stored tables open without reading footers.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    CALENDAR: CALENDAR_SCHEMA,
    CLOCK: CLOCK_SCHEMA,
    **{name: dimension_schema(spec) for name, spec in DIMENSIONS.items()},
    **{name: fact_schema(spec) for name, spec in FACTS.items()},
}
