"""Declared read schemas of the nine hospital document collections.

Loads never infer schemas: every collection is read with the struct type below,
so a scan does not need an inference pass and a missing field reads as null.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


def _ints(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.IntegerType(), True) for n in names]


def _doubles(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.DoubleType(), True) for n in names]


STAY = T.StructType(
    _strings(
        "department_name", "room_name", "admission_category", "record_type",
        "admission_mode", "disposition", "entry_diagnosis", "exit_diagnosis",
        "delivery_prognosis",
    )
    + _ints("transfer_requested", "died", "pregnancies", "children_per_birth")
    + _strings(
        "entered_at", "exited_at", "transferred_at", "died_at",
        "last_period_date", "due_date", "from_date", "to_date",
    )
)

TREATMENTS = T.StructType(
    _strings("doc_id", "patient_code", "family_name", "middle_name", "given_name")
    + _ints("age")
    + _strings("birth_date")
    + _ints("birth_year")
    + _strings("phone", "house_number", "nationality")
    + _ints("father_birth_year", "mother_birth_year")
    + _strings(
        "id_card_date", "gender", "ethnicity", "occupation_code", "occupation_name",
        "district_name", "province_name", "facility_code", "record_type",
        "disposition", "discharge_mode", "discharge_diagnosis", "status",
    )
    + _ints("emergency_surgery")
    + _strings(
        "synced_at", "received_at", "admission_date", "discharge_date",
        "arv_start_date", "inh_start_date", "tb_start_date", "arv_drug_start_date",
        "next_visit_date", "queue_ticket_date", "dispense_date",
    )
    + [T.StructField("stays", T.ArrayType(STAY, True), True)]
)

SERVICE_ORDERS = T.StructType(
    _strings(
        "doc_id", "patient_code", "district_code", "district_name", "commune_code",
        "commune_name", "occupation_name", "record_type", "facility_name",
        "department_name", "room_code", "payer_name", "status", "service_name",
        "service_type_name", "service_group", "unit", "ingredient_code",
        "ingredient_name", "strength",
    )
    + _doubles(
        "insurer_paid", "copay", "insured_price", "service_price", "quantity",
        "line_total", "insurer_rate",
    )
    + _strings(
        "ordered_at", "sampled_at", "resulted_at", "synced_at",
        "insurer_approval_date", "accounting_approval_date",
    )
)

INVOICE_LINES = T.StructType(
    _strings(
        "doc_id", "facility_code", "service_name", "unit", "department_name",
        "collecting_department_name", "service_group", "payer_name", "record_type",
    )
    + _doubles(
        "amount", "service_price", "insured_price", "unit_price", "insurer_rate",
        "benefit_level", "quantity", "line_total", "patient_paid", "copay",
        "insurer_paid", "waived", "consumables_cost",
    )
    + _strings("ordered_at")
)

LAB_TESTS = T.StructType(
    _strings(
        "doc_id", "department_code", "room_code", "service_type_code",
        "service_group_code", "record_type", "facility_name", "payer_name", "status",
    )
    + _doubles("service_price")
    + _strings("synced_at", "ordered_at")
)

MERGED_ORDERS = T.StructType(
    _strings(
        "doc_id", "department_code", "department_name", "room_code", "room_name",
        "payer_code", "payer_name", "service_group",
    )
)

SERVICES = T.StructType(
    _strings(
        "doc_id", "doctor_code", "doctor_name", "service_code", "service_name",
        "service_type_code", "service_type_name",
    )
)

INVOICES = T.StructType(
    _strings(
        "doc_id", "facility_code", "facility_name", "receipt_type_code",
        "receipt_type", "payment_method_code", "payment_method",
    )
)

PROCEDURES = T.StructType(_strings("doc_id", "procedure_type_code", "procedure_type"))

ADMISSIONS = T.StructType(_strings("doc_id", "admission_category"))

COLLECTIONS: dict[str, T.StructType] = {
    "treatments": TREATMENTS,
    "service_orders": SERVICE_ORDERS,
    "invoice_lines": INVOICE_LINES,
    "lab_tests": LAB_TESTS,
    "merged_orders": MERGED_ORDERS,
    "services": SERVICES,
    "invoices": INVOICES,
    "procedures": PROCEDURES,
    "admissions": ADMISSIONS,
}
