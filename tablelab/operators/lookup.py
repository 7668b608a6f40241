"""Skew-tolerant joins against lookup tables of any size with one row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tablelab.execution import get_shuffle_partitions
from tablelab.functions.sql import quoted
from tablelab.sources.tables import materialize_to_parquet

MAX_BROADCAST_BYTES = 32 * 2**20
_MAX_HASH_JOIN_PARTITION_BYTES = 8 * 2**20
_BYTES_PER_VALUE = 16


class LookupTable:
    """A materialized table, unique on ``key``, whose estimated size determines the join strategy.

    Up to ``MAX_BROADCAST_BYTES`` it is broadcast to avoid a shuffle. Larger tables use a shuffle
    hash join, or a sort-merge join if the size per partition is too large to hash.
    """

    def __init__(self, table: DataFrame, key: str):
        self.table = materialize_to_parquet(table, "lookup")
        self._key = key
        self._size = _estimate_table_bytes(self.table)

    def join(
        self, rows: DataFrame, on: str, how: str = "left", spread_by: str | None = None
    ) -> DataFrame:
        """Add the table's non-key columns to ``rows``, using their column ``on`` as the join key.

        If the join key may be skewed, pass a row identifier column as ``spread_by``. Shuffle joins
        are then salted by its hash, and each lookup row is replicated once for every salt that
        actually occurs with its key.
        """
        table = self.table.withColumnRenamed(self._key, "_key")
        n_partitions = get_shuffle_partitions(rows.sparkSession)
        strategy = _choose_join_strategy(self._size, n_partitions)
        if strategy == "broadcast" or spread_by is None:
            hinted_lookup = table.hint(strategy)
            return rows.join(
                hinted_lookup, rows[on] == hinted_lookup["_key"], how
            ).drop(hinted_lookup["_key"])
        salt = F.pmod(F.xxhash64(rows[spread_by]), F.lit(n_partitions))
        salted_keys = rows.select(
            rows[on].alias("_key"), salt.alias("_salt")
        ).distinct()
        salted_lookup = materialize_to_parquet(
            salted_keys.join(table, "_key"), "lookup"
        )
        join_condition = (rows[on] == salted_lookup["_key"]) & (
            salt == salted_lookup["_salt"]
        )
        return rows.join(salted_lookup, join_condition, how).drop(
            salted_lookup["_key"], salted_lookup["_salt"]
        )


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    spread_by: str | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table`` on the shared column ``key`` via a single-use ``LookupTable``."""
    return LookupTable(table, key).join(rows, key, how, spread_by)


def _choose_join_strategy(size: int, n_partitions: int) -> str:
    if size <= MAX_BROADCAST_BYTES:
        return "broadcast"
    return (
        "shuffle_hash"
        if size <= _MAX_HASH_JOIN_PARTITION_BYTES * n_partitions
        else "merge"
    )


def _estimate_table_bytes(table: DataFrame) -> int:
    row_bytes = sum(
        _estimate_value_bytes(F.col(quoted(f.name)), f.dataType) for f in table.schema
    )
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    base_bytes = F.lit(_BYTES_PER_VALUE).cast("long")
    if isinstance(kind, StringType | BinaryType):
        return F.coalesce(base_bytes + F.octet_length(value), base_bytes)
    if isinstance(kind, StructType):
        return sum(
            (_estimate_value_bytes(value[f.name], f.dataType) for f in kind), base_bytes
        )
    if isinstance(kind, ArrayType):
        array_bytes = F.aggregate(
            value,
            base_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
        )
        return F.coalesce(array_bytes, base_bytes)
    return base_bytes
