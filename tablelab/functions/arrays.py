"""Count array elements and convert arrays to MLlib vectors."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, UserDefinedType

from tablelab.functions.sql import quoted


def item_counts(column: str) -> Column:
    """Count each distinct array item, returning ``(item, n)`` structs in ascending item order.

    Counting within the row avoids an explode and a shuffle.
    """
    run_ends = "filter(sequence(1, size(items)), i -> i = size(items) OR items[i] != items[i - 1])"
    run_struct = (
        "struct(items[stop - 1] AS item, stop - coalesce(get(ends, i - 1), 0) AS n)"
    )
    # transform over a single-element array binds a value to a name so it can be reused.
    runs = f"transform(array({run_ends}), ends -> transform(ends, (stop, i) -> {run_struct}))[0]"
    return F.expr(
        f"transform(array(sort_array({quoted(column)})),"
        f" items -> if(size(items) > 0, {runs}, array()))[0]"
    )


def sparse_vector(
    size: int, indices: str, values: str, vector_type: UserDefinedType | None = None
) -> Column:
    """Build an MLlib sparse vector from SQL expressions for its ascending indices and their values.

    Spark has no built-in constructor for one, but can parse it from JSON without leaving the JVM.
    """
    vector = f"named_struct('type', 0, 'size', {size}, 'indices', {indices}, 'values', {values})"
    schema = StructType().add("vector", vector_type or VectorUDT())
    return F.from_json(F.expr(f"to_json(named_struct('vector', {vector}))"), schema)[
        "vector"
    ]
