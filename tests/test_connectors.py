"""Sources in other formats and a warehouse in a database reached over JDBC.

The database is an embedded in-memory Derby of the test process (no server).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from starloom.operators.load import load_dimension
from starloom.plans import hospital
from starloom.plans import reference_sql as ref
from starloom.sources.documents import SourceCatalog
from starloom.sources.warehouse import Warehouse
from tests.conftest import assert_same_rows, data_dir


def test_json_documents_read_with_declared_schema(spark):
    parquet = SourceCatalog(data_dir("odd"))
    root = tempfile.mkdtemp(prefix="starloom-json-")
    parquet.read(spark, "treatments").write.json(os.path.join(root, "treatments"))
    as_json = SourceCatalog(root, fmt="json", suffix="")
    got = as_json.read(spark, "treatments")
    assert got.schema == parquet.read(spark, "treatments").schema
    assert sorted(map(str, got.collect())) == sorted(map(str, parquet.read(spark, "treatments").collect()))


def test_dimension_load_into_database_tables(spark):
    url = f"jdbc:derby:memory:starloom_test_{uuid.uuid4().hex[:8]};create=true"
    db = Warehouse(url, kind="jdbc")
    source = SourceCatalog(data_dir("odd")).read(spark, "merged_orders")
    assert db.read(spark, "dim_department") is None
    first = load_dimension(spark, source, hospital.DEPARTMENT, db)
    assert first > 0
    assert load_dimension(spark, source, hospital.DEPARTMENT, db) == 0
    stored = db.read(spark, "dim_department").select(*hospital.DEPARTMENT.output_columns)
    assert_same_rows(stored, "odd", ref.DEPARTMENT_DIMENSION_SQL)


def test_whole_load_into_database_tables(spark):
    from starloom.plans import jobs
    from starloom.plans.loads import WAREHOUSE_LOAD_SQL

    assert_same_rows(jobs.warehouse_in_database(spark, data_dir("sf0.001")), "sf0.001", WAREHOUSE_LOAD_SQL)


def test_large_database_table_is_read_in_ranges(spark):
    url = f"jdbc:derby:memory:starloom_test_{uuid.uuid4().hex[:8]};create=true"
    rows = [(i if i % 10 else None, f"name {i}") for i in range(1, 101)]
    db = Warehouse(url, kind="jdbc", rows_per_read=30)
    db.append(spark.createDataFrame(rows, "row_id long, name string"), "numbered")
    read = db.read(spark, "numbered")
    assert read.rdd.getNumPartitions() == 4
    assert sorted(map(tuple, read.collect()), key=str) == sorted(rows, key=str)
    few = Warehouse(url, kind="jdbc").read(spark, "numbered")
    assert few.rdd.getNumPartitions() == 1 and few.count() == 100
    db.append(spark.createDataFrame([], "row_id long, name string"), "no_rows")
    assert db.read(spark, "no_rows").count() == 0
