"""Pseudonyms that only the holder of a secret can compute."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starloom.session import job_warehouse_root
from starloom.sources.files import read_text, write_new

SECRET_CONF = "spark.starloom.pseudonym.secret"
_BLOCK = 64  # bytes that SHA-256 takes in at a time


def pseudonym(value: Column, secret: bytes) -> Column:
    """The keyed digest (HMAC-SHA-256, as lower-case hex) of a text; null for null.

    Without the secret it can't be found by hashing all likely values, as a plain digest can.
    """
    key = (hashlib.sha256(secret).digest() if len(secret) > _BLOCK else secret).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def stored_secret(spark: SparkSession) -> bytes:
    """The secret that ``spark.starloom.pseudonym.secret`` names, else one made at first use.

    The latter is kept beside the job warehouses, apart from every released table, so
    that later runs give the same pseudonyms. Who may read that file can undo them.
    """
    named = spark.conf.get(SECRET_CONF, None)
    if named:
        return named.encode()
    path = f"{job_warehouse_root(spark)}/_secrets/pseudonyms"
    write_new(spark, path, secrets.token_hex(32))
    return read_text(spark, path).encode()
