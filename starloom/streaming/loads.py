"""Continuous loads over collections that arrive as files.

Every query keeps a checkpoint, so a restart resumes after the last committed
batch without losing or repeating rows:

* facts: each micro-batch is resolved against dimensions stored before the stream
  started and committed under the stream's own id and the batch's number, so a batch
  that is delivered again adds nothing. Its files lie beside those of batch loads and
  other streams. Row ids go on from the greatest one stored.
* dimension members: each micro-batch appends the keys the stored table lacks
  (null-safe anti join), so a replay finds its members already stored.
* re-delivered documents: streaming deduplication on ``doc_id`` keeps every seen
  id in the state store (no watermark, so a repeat is dropped however late) and
  the file sink commits each batch exactly once.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.keys import number_rows
from starloom.operators.load import fact_source_rows, load_dimension, next_id, resolve_fact, row_counts, stored_dimensions
from starloom.plans import hospital
from starloom.plans.jobs import fresh_warehouse
from starloom.plans.loads import load_dimensions
from starloom.sources.commits import CommitLog
from starloom.sources.documents import SourceCatalog
from starloom.sources.warehouse import Warehouse
from starloom.specs import DimensionSpec, FactSpec


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream of a checkpoint folder when it first started."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def append_fact_batch(
    spark: SparkSession, batch: DataFrame, spec: FactSpec, warehouse: Warehouse, commit: str, dims: dict[str, DataFrame], counts: dict[str, int]
) -> bool:
    """Append the fact rows of one batch of documents, once for each commit name; whether it did.

    Writers of one table take turns: ids follow the greatest one stored when the batch starts.
    """
    log = CommitLog(spark, warehouse.table_path(spec.name))
    if log.is_known(commit):
        return False
    numbered = number_rows(fact_source_rows(batch, spec), spec.id_column, start=next_id(warehouse.read(spark, spec.name), spec.id_column))
    rows = resolve_fact(numbered.rows, spec, dims, hospital.DIMENSIONS, dimension_rows=counts, extra={spec.id_column: F.col(spec.id_column)})
    return log.commit(rows.select(*spec.output_columns), commit)


def start_fact_stream(
    spark: SparkSession,
    stream: DataFrame,
    spec: FactSpec,
    warehouse: Warehouse,
    checkpoint: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Append fact rows for every arriving document of ``spec``'s source.

    The table may hold rows of batch loads and of other streams.
    """
    dims = stored_dimensions(spark, warehouse, sorted({c.dimension for c in spec.lookups}))
    counts = row_counts(dims)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_fact_batch(spark, batch, spec, warehouse, f"{stream_id(spark, checkpoint)}-{batch_id}", dims, counts)

    return _start(stream.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def start_member_stream(
    spark: SparkSession,
    stream: DataFrame,
    spec: DimensionSpec,
    warehouse: Warehouse,
    checkpoint: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Add each new member of ``spec`` the first time it appears in the stream."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        load_dimension(spark, batch, spec, warehouse)

    return _start(stream.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def start_dedup_stream(
    stream: DataFrame, key: list[str], path: str, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Write each document once, dropping repeats of ``key`` whenever they arrive."""
    deduped = stream.dropDuplicates(key)
    return _start(deduped.writeStream.format("parquet").option("path", path), checkpoint, available_now)


# -- jobs over a folder of collections ----------------------------------------------
def run_to_end(query: StreamingQuery) -> None:
    """Wait until a stream has read all that is there; raise what stopped it."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def lab_test_fact_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lab test facts loaded from the lab test files as a stream; the stored fact rows."""
    sources = SourceCatalog(source_dir)
    spec = hospital.LAB_TEST
    wh = fresh_warehouse(spark, "stream_lab_test_facts")
    load_dimensions(spark, sources, wh, sorted({c.dimension for c in spec.lookups}))
    stream = sources.read_stream(spark, spec.source, max_files_per_trigger)
    run_to_end(start_fact_stream(spark, stream, spec, wh, wh.table_path("_checkpoints/" + spec.name)))
    return spark.read.parquet(wh.table_path(spec.name)).select(*spec.output_columns)


def status_member_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Status members added from service orders read as a stream; the stored dimension."""
    sources = SourceCatalog(source_dir)
    spec = hospital.STATUS
    wh = fresh_warehouse(spark, "stream_dimension_members")
    stream = sources.read_stream(spark, spec.source, max_files_per_trigger)
    run_to_end(start_member_stream(spark, stream, spec, wh, wh.table_path("_checkpoints/" + spec.name)))
    return wh.read(spark, spec.name).select(*spec.output_columns)


def invoice_line_dedup_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Invoice lines read as a stream with re-delivered documents dropped; the stored rows."""
    sources = SourceCatalog(source_dir)
    wh = fresh_warehouse(spark, "stream_invoice_line_dedup")
    stream = sources.read_stream(spark, "invoice_lines", max_files_per_trigger)
    path = wh.table_path("invoice_lines_once")
    run_to_end(start_dedup_stream(stream, ["doc_id"], path, wh.table_path("_checkpoints/invoice_lines_once")))
    return spark.read.parquet(path)

