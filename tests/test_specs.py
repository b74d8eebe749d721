"""Specs round-trip through JSON, so a model can live in configuration files."""

from __future__ import annotations

from starloom.plans import hospital
from starloom.specs import DimensionSpec, FactSpec


def test_dimension_specs_round_trip():
    for spec in hospital.DIMENSIONS.values():
        assert DimensionSpec.from_json(spec.to_json()) == spec


def test_fact_specs_round_trip():
    for spec in hospital.FACTS.values():
        assert FactSpec.from_json(spec.to_json()) == spec


def test_model_shape():
    assert len(hospital.DIMENSIONS) == 27
    assert {n: len(f.output_columns) for n, f in hospital.FACTS.items()} == {
        "fact_service_order": 32, "fact_invoice_line": 24, "fact_lab_test": 13, "fact_treatment_stay": 43,
    }
    assert sum(len(f.lookups) for f in hospital.FACTS.values()) == 41
    assert sorted(n for g in hospital.DIMENSION_GROUPS.values() for n in g) == sorted(hospital.DIMENSIONS)
