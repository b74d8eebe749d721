"""Streaming loads: results equal the batch definitions; restarts neither lose nor repeat rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from starloom.operators.load import load_fact, row_counts, stored_dimensions
from starloom.plans import hospital, jobs
from starloom.plans import reference_sql as ref
from starloom.plans.loads import load_dimensions
from starloom.sources.commits import CommitLog
from starloom.sources.documents import SourceCatalog
from starloom.streaming import loads as streaming
from tests.conftest import assert_same_rows, data_dir, rows_of


def split_copy(spark, dataset: str, name: str, parts: int) -> SourceCatalog:
    """The collection rewritten as ``parts`` files in a new folder, to arrive as several batches."""
    root = tempfile.mkdtemp(prefix="starloom-stream-src-")
    df = SourceCatalog(data_dir(dataset)).read(spark, name)
    df.repartition(parts).write.parquet(os.path.join(root, name))
    return SourceCatalog(root, suffix="")


def in_folders(spark, dataset: str, names: list[str]) -> str:
    """A source folder in which each of the collections is a folder of three files, named like a single file."""
    root = tempfile.mkdtemp(prefix="starloom-stream-folders-")
    for name in names:
        SourceCatalog(data_dir(dataset)).read(spark, name).repartition(3).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_member_stream_reads_a_collection_in_a_folder(spark):
    df = streaming.status_member_stream(spark, in_folders(spark, "odd", ["service_orders"]))
    assert_same_rows(df.select("status"), "odd", "SELECT DISTINCT status FROM service_orders")


def test_dedup_stream_reads_a_collection_in_a_folder(spark):
    df = streaming.invoice_line_dedup_stream(spark, in_folders(spark, "odd", ["invoice_lines"]))
    assert_same_rows(df, "odd", "SELECT DISTINCT * FROM invoice_lines")


def test_fact_stream_reads_a_collection_in_a_folder(spark):
    names = ["lab_tests", *{hospital.DIMENSIONS[c.dimension].source for c in hospital.LAB_TEST.lookups}]
    df = streaming.lab_test_fact_stream(spark, in_folders(spark, "odd", names))
    assert_same_rows(df, "odd", ref.LAB_TEST_FACT_ROWS_SQL, [c.name for c in hospital.LAB_TEST.columns])


def test_lab_test_fact_stream_matches_batch(spark):
    df = streaming.lab_test_fact_stream(spark, data_dir("odd"))
    spec = hospital.LAB_TEST
    assert_same_rows(df, "odd", ref.LAB_TEST_FACT_ROWS_SQL, [c.name for c in spec.columns])
    assert df.select(spec.id_column).distinct().count() == df.count()


def test_fact_stream_restart_in_batches(spark):
    sources = split_copy(spark, "odd", "lab_tests", 4)
    spec = hospital.LAB_TEST
    wh = jobs.fresh_warehouse(spark, "stream_restart")
    load_dimensions(spark, SourceCatalog(data_dir("odd")), wh, sorted({c.dimension for c in spec.lookups}))
    ck = wh.table_path("_checkpoints/facts")
    for _ in range(2):
        q = streaming.start_fact_stream(spark, sources.read_stream(spark, "lab_tests", 1), spec, wh, ck)
        q.awaitTermination()
    stored = spark.read.parquet(wh.table_path(spec.name))
    assert len(CommitLog(spark, wh.table_path(spec.name)).commits()) == 4
    assert_same_rows(stored.select(*spec.output_columns), "odd", ref.LAB_TEST_FACT_ROWS_SQL,
                     [c.name for c in spec.columns])
    assert stored.select(spec.id_column).distinct().count() == stored.count()


def test_member_stream_adds_each_status_once(spark):
    sources = split_copy(spark, "odd", "service_orders", 3)
    wh = jobs.fresh_warehouse(spark, "members")
    ck = wh.table_path("_checkpoints/status")
    for _ in range(2):
        streaming.start_member_stream(spark, sources.read_stream(spark, "service_orders", 1), hospital.STATUS,
                                      wh, ck).awaitTermination()
    df = wh.read(spark, "dim_status")
    want = SourceCatalog(data_dir("odd")).read(spark, "service_orders").select("status").distinct().count()
    assert df.count() == want == df.select("status").distinct().count() == df.select("status_id").distinct().count()


def test_invoice_dedup_stream(spark):
    df = streaming.invoice_line_dedup_stream(spark, data_dir("odd"))
    assert_same_rows(df, "odd", "SELECT DISTINCT * FROM invoice_lines")
    sources = split_copy(spark, "odd", "invoice_lines", 3)
    root = tempfile.mkdtemp(prefix="starloom-dedup-")
    for _ in range(2):
        streaming.start_dedup_stream(sources.read_stream(spark, "invoice_lines", 1), ["doc_id"],
                                     os.path.join(root, "out"), os.path.join(root, "ck")).awaitTermination()
    out = spark.read.parquet(os.path.join(root, "out"))
    assert out.count() == out.select("doc_id").distinct().count() == df.count()
    assert out.where(F.col("doc_id").isNull()).count() == 0


def test_streams_and_batches_share_a_fact_table(spark):
    """A batch load, two streams, a restart and a repeated batch leave each document's row once."""
    spec, sources = hospital.LAB_TEST, SourceCatalog(data_dir("odd"))
    wh = jobs.fresh_warehouse(spark, "shared_fact")
    load_dimensions(spark, sources, wh, sorted({c.dimension for c in spec.lookups}))
    labs = sources.read(spark, "lab_tests")
    share = F.pmod(F.crc32("doc_id"), F.lit(3))
    load_fact(spark, labs.where(share == 0), spec, wh, hospital.DIMENSIONS)
    before = rows_of(wh.read(spark, spec.name))
    roots = [tempfile.mkdtemp(prefix="starloom-shared-") for _ in range(2)]
    for part, root in enumerate(roots, 1):
        labs.where(share == part).repartition(2).write.parquet(os.path.join(root, "lab_tests"))
    for root in [*roots, roots[0]]:  # the first stream starts again
        stream = SourceCatalog(root, suffix="").read_stream(spark, "lab_tests", 1)
        streaming.start_fact_stream(spark, stream, spec, wh, wh.table_path("_checkpoints/" + os.path.basename(root))).awaitTermination()
    log = CommitLog(spark, wh.table_path(spec.name))
    assert len(log.commits()) == 4
    dims = stored_dimensions(spark, wh, sorted({c.dimension for c in spec.lookups}))
    assert not streaming.append_fact_batch(spark, labs, spec, wh, log.commits()[0], dims, row_counts(dims))
    stored = wh.read(spark, spec.name)
    assert_same_rows(stored, "odd", ref.LAB_TEST_FACT_ROWS_SQL, [c.name for c in spec.columns])
    after = rows_of(stored)
    assert len({r[-1] for r in after}) == len(after) and set(before) <= set(after)
    assert load_fact(spark, labs, spec, wh, hospital.DIMENSIONS) == 0


def test_commit_left_half_done_is_finished(spark, monkeypatch):
    """A writer that stops after its claim, or in the middle of moving files, loses and repeats nothing."""
    folder = os.path.join(tempfile.mkdtemp(prefix="starloom-commits-"), "t")
    log = CommitLog(spark, folder)
    log.commit(spark.range(5), "first")
    replaced = [n for n in os.listdir(folder) if n.startswith("first-part")]
    monkeypatch.setattr(CommitLog, "_finish", lambda self, commit: None)
    log.commit(spark.range(10, 14).repartition(2), "second", replaced)
    monkeypatch.undo()
    assert spark.read.parquet(folder).count() == 5
    attempt = log._claim("second")["attempt"]
    name = next(n for n in sorted(os.listdir(f"{folder}/_attempts/{attempt}")) if n.startswith("part-"))
    os.rename(f"{folder}/_attempts/{attempt}/{name}", f"{folder}/second-{name}")
    assert not log.commit(spark.range(99), "second")
    assert rows_of(spark.read.parquet(folder)) == [(i,) for i in range(10, 14)]
    assert log.commits() == ["first", "second"]
