"""Deterministic pseudorandom numbers derived from a row's key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelab.functions.sql import quoted, string


def unit_hash(key: str, salt: str, seed: int) -> Column:
    """Return a uniform value in [0, 1) from the first 32 bits of the MD5 of ``seed:salt:key``.

    The result is reproducible on any cluster and in any engine with MD5. Different salts give
    independent values, so one seed can be used for both a split and the folds within it.
    """
    hash_input = f"concat({string(f'{seed}:{salt}:')}, string({quoted(key)}))"
    return F.expr(f"bigint(conv(substr(md5({hash_input}), 1, 8), 16, 10)) / {2**32}D")
