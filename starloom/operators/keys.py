"""Dense 64-bit surrogate ids without a single-task window.

A global ``row_number`` puts every row in one task. Instead:

* :func:`number_rows` gives each row ``start + offset(partition) + position in
  partition``. The rows are materialised once (a reliable checkpoint in
  ``spark.checkpoint.dir``) and both the per-partition counts and the numbering
  read that checkpoint. Neither file splits, which follow the current core
  count, nor sampled range bounds can differ between them, and a lost executor
  re-reads the checkpoint. When an order is requested the rows are
  range-partitioned and sorted first, so the ids follow the keys densely.
* :func:`number_in_one_task` numbers a set checked to hold at most
  :data:`SINGLE_TASK_ROWS` rows in one sorted task, the cheapest way for the
  new members of a dimension.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import checkpoint_dir

_PID = "_starloom_pid"
_POS = "_starloom_pos"


@dataclass(frozen=True)
class Numbered:
    """Rows with their new ids, and how many there are."""

    rows: DataFrame
    count: int


def number_rows(
    df: DataFrame,
    id_col: str,
    order_by: Sequence[str] | None = None,
    start: int = 0,
) -> Numbered:
    """Append ``id_col`` = ``start, start+1, ...`` densely to every row.

    With ``order_by``, ids ascend with those columns (nulls first, text by code
    point), so the result does not depend on input partitioning. Without it the
    ids are dense and distinct but their assignment to rows is arbitrary.
    """
    checkpoint_dir(df.sparkSession)
    if order_by:
        # The range sort samples its input before sorting it; persist an
        # expensive input first so it is not computed twice.
        staged = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).checkpoint(eager=True)
    else:
        staged = df.checkpoint(eager=True)

    counts = staged.groupBy(F.spark_partition_id().alias(_PID)).count().collect()
    return _with_offsets(staged, counts, start, id_col, df.columns)


def _with_offsets(df: DataFrame, counts: list, start: int, id_col: str, keep: list[str]) -> Numbered:
    counts = sorted(counts, key=lambda r: r[_PID])
    total = 0
    offsets = []
    for row in counts:
        offsets.append((int(row[_PID]), start + total))
        total += int(row["count"])
    spark = df.sparkSession
    positioned = df.select(
        "*", F.spark_partition_id().alias(_PID), F.monotonically_increasing_id().alias(_POS)
    )
    offset_df = spark.createDataFrame(offsets, f"{_PID} int, _starloom_offset bigint")
    local = F.col(_POS) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    rows = positioned.join(F.broadcast(offset_df), _PID).select(
        *[F.col(f"`{c}`") for c in keep], (F.col("_starloom_offset") + local).alias(id_col)
    )
    return Numbered(rows, total)


# Largest row count numbered in a single sorted task (checked by a count first).
SINGLE_TASK_ROWS = 1_000_000


def number_in_one_task(df: DataFrame, id_col: str, order_by: Sequence[str], start: int = 0) -> DataFrame:
    """Ids ``start, start+1, ...`` in key order, from one sorted partition.

    For inputs whose size has been checked against :data:`SINGLE_TASK_ROWS`:
    one task sorts them and numbers them in order, with no checkpoint and no
    count pass. The keys must be unique, so the order (and the ids) is the same
    however often the plan is computed.
    """
    ordered = df.repartition(1).sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order_by])
    return ordered.select(
        *[F.col(f"`{c}`") for c in df.columns], (F.lit(start) + F.monotonically_increasing_id()).alias(id_col)
    )
