"""Blocks of searched rows that meet blocks of queries.

Exact searches compare every query with every row. Rows and queries are packed into
blocks, so that each meeting is one row of a join and one piece of numpy work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meetings(data: DataFrame, asked: DataFrame, on: list[str] | None = None) -> DataFrame:
    """Every block of ``data`` beside every block of ``asked`` with equal values of ``on``.

    ``data`` must be a stored table with a ``block`` column that names its rows. Its
    blocks are dealt over as many parts as there are blocks, and queries are copied to
    each part: no task gathers more than its share of either side.
    """
    parts = max(1, data.count())
    dealt = data.withColumn("_part", F.pmod(F.xxhash64("block"), F.lit(parts)).cast("int"))
    copied = asked.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    # The copies grow with the data, so they are dealt out to their parts and never broadcast.
    return dealt.join(copied.hint("merge"), [*(on or []), "_part"]).drop("_part")
