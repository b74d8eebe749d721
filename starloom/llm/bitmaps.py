"""Sets of hashes as bitmaps of a fixed size, for filters that every task holds.

A bitmap takes 2 MB whatever it stands for. It answers "surely not" or "perhaps", so a
filter by it leaves out only rows that aren't needed. The fuller it gets, the less it
leaves out.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACES = 1 << 24
_BUCKET = 1 << 15  # places that one row of Spark's bitmap aggregation covers


def _parts(rows: DataFrame, hashes: Column) -> DataFrame:
    """The bitmap of a column of 64-bit hashes as at most 512 rows (number, bits) of 4 kB."""
    place = hashes.bitwiseAND(F.lit(PLACES - 1)) + 1  # Spark counts from 1
    return rows.where(hashes.isNotNull()).groupBy(F.bitmap_bucket_number(place).alias("number")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))


def bitmap_of(rows: DataFrame, hashes: Column) -> bytes:
    """The bitmap of a column of 64-bit hashes; at most 512 rows of 4 kB reach the driver."""
    found = np.zeros((PLACES // _BUCKET, _BUCKET // 8), dtype=np.uint8)
    for row in _parts(rows, hashes).collect():
        found[row["number"] - 1] = np.frombuffer(row["bits"], dtype=np.uint8)
    return found.tobytes()


def perhaps_in(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each unsigned hash, whether its place is set in the bitmap (as unsigned bytes)."""
    places = hashes & np.uint64(PLACES - 1)
    return (bitmap[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def perhaps_among(rows: DataFrame, hashes: Column, wanted: DataFrame, wanted_hashes: Column) -> DataFrame:
    """The ``rows`` whose hash may be one of ``wanted``, by joining the bitmap itself, for jobs without Python workers."""
    parts = F.broadcast(_parts(wanted, wanted_hashes))
    place = hashes.bitwiseAND(F.lit(PLACES - 1)) + 1
    bit = F.bitmap_bit_position(place).cast("int")
    byte = F.ascii(F.decode(F.substring(parts["bits"], F.shiftright(bit, 3) + 1, F.lit(1)), "ISO-8859-1"))
    is_set = F.call_function("shiftright", byte, bit.bitwiseAND(F.lit(7))).bitwiseAND(F.lit(1)) == 1
    return rows.join(parts, (F.bitmap_bucket_number(place) == parts["number"]) & is_set, "left_semi")
