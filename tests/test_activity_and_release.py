"""Scorecard, repeated orders, released records, unified names and model files. Codes and names in small rows are made up."""

from __future__ import annotations

import hashlib
import hmac
import json
import os

import pytest
from pyspark.sql import functions as F

from starloom.functions.pseudonyms import pseudonym, stored_secret
from starloom.plans import activity, members, research
from starloom.session import new_job_folder
from starloom.sources.documents import SourceCatalog
from tests.conftest import assert_same_rows, data_dir, rows_of


@pytest.mark.parametrize("job, sql", [(activity.facility_month_scorecard, activity.SCORECARD_SQL), (activity.repeated_orders, activity.REPEATED_ORDERS_SQL)])
def test_equal_to_reference(spark, job, sql):
    assert_same_rows(job(spark, data_dir("odd")), "odd", sql)


def test_same_day_orders_follow_doc_id(spark):
    """The first of a day is no repeat; its cost isn't counted."""
    rows = [("b", "p", "x", "20220101", 2.0), ("a", "p", "x", "20220101", 1.0), ("c", "p", "x", "20220108", 4.0), ("d", "p", "x", "20220116", 8.0), ("e", "q", "x", "20220102", None)]
    root = os.path.join(new_job_folder(spark, "test"), "service_orders.parquet")
    spark.createDataFrame(rows, "doc_id string, patient_code string, service_name string, ordered_at string, line_total double").write.parquet(root)
    assert rows_of(activity.repeated_orders(spark, os.path.dirname(root))) == [("x", 5, 2, 1, 600)]


def test_released_records(spark):
    df = research.deidentified_treatments(spark, data_dir("sf0.01"))
    columns = ["birth_decade", "gender", "district_name", *research.RELEASED, "stay_count"]
    assert df.columns == ["pseudonym", *columns]
    assert_same_rows(df, "sf0.01", research.RELEASED_RECORDS_SQL, columns)
    assert rows_of(df) == rows_of(research.deidentified_treatments(spark, data_dir("sf0.01")))
    codes = SourceCatalog(data_dir("sf0.01")).read(spark, "treatments").select("patient_code").distinct()
    plain = codes.select(F.explode(F.array(F.sha2("patient_code", 256), F.md5("patient_code"), F.sha1("patient_code"), "patient_code")).alias("pseudonym"))
    assert df.where("pseudonym is not null").count() > 0 == df.join(plain, "pseudonym").count()


def test_pseudonym_is_a_keyed_digest(spark):
    codes = spark.createDataFrame([("é1",), ("",), (None,)], "code string")
    for secret in (b"made-up", b"k" * 100):
        got = [r[0] for r in codes.select(pseudonym(F.col("code"), secret)).collect()]
        assert got == [hmac.new(secret, c.encode(), hashlib.sha256).hexdigest() for c in ("é1", "")] + [None]
    assert stored_secret(spark) == stored_secret(spark) and len(stored_secret(spark)) == 64


def test_names_that_are_one(spark):
    composed, apart = "Khoáng", "Khoáng"
    names = [composed, apart, "  KHOÁNG ", "Khoang", "a\t b", "A B", "a-b", "", " ", None]
    rows = [("d", i, n) for i, n in enumerate(names)] + [("other", 0, composed)]
    found = members.unified(spark.createDataFrame(rows, "dimension_name string, member_id long, member_name string"))
    got = {r.member_id: r.unified_id for r in found.where("dimension_name = 'd'").collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7, 8: 7, 9: 9}


def test_members_of_the_star(spark):
    found = members.unify_member_names(spark, data_dir("odd")).toPandas()
    assert set(found.dimension_name) == set(members.NAMED_DIMENSIONS)
    first = {}
    for r in found.sort_values("member_id").itertuples():
        assert r.unified_id == first.setdefault((r.dimension_name, members.plain_name(r.member_name)), r.member_id)
