"""Nested JSON: take records out of an envelope, flatten them, keep their position.

``unwrap`` is a ``posexplode`` (a Generate node: no shuffle, no Python), and
``flatten`` one ``select`` built by walking the struct type, so both stay in
whole-stage codegen and scale with the number of records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.operators.cleanse import quote


def unwrap(
    df: DataFrame,
    field: str,
    keep: Sequence[str] = (),
    index: str = "index",
    record: str = "record",
) -> DataFrame:
    """One row per element of the array column ``field``, with its 0-based ``index``.

    Other envelope columns are dropped unless named in ``keep``. A NULL or empty
    array gives no rows.
    """
    return df.select(
        *[F.col(quote(k)) for k in keep],
        F.posexplode(F.col(quote(field))).alias(index, record),
    )


def _leaves(dtype: T.DataType, col: Column, name: str, sep: str,
            arrays_as_json: bool) -> list[tuple[str, Column]]:
    if isinstance(dtype, T.StructType):
        out: list[tuple[str, Column]] = []
        for f in dtype.fields:
            out.extend(_leaves(f.dataType, col.getField(f.name),
                              f"{name}{sep}{f.name}" if name else f.name, sep, arrays_as_json))
        return out
    if arrays_as_json and isinstance(dtype, (T.ArrayType, T.MapType)):
        return [(name, F.to_json(col))]
    return [(name, col)]


def flatten(
    df: DataFrame,
    sep: str = ".",
    columns: Sequence[str] | None = None,
    arrays_as_json: bool = False,
) -> DataFrame:
    """Flatten struct columns to any depth into ``parent<sep>child`` leaf columns.

    Leaves come in schema order, depth first; a NULL parent gives NULL leaves and
    an empty struct gives no column. Arrays stay whole, or become compact JSON
    text with ``arrays_as_json``. Only ``columns`` are flattened when given.
    """
    targets = set(columns) if columns is not None else None
    out: list[Column] = []
    names: list[str] = []
    for field in df.schema.fields:
        col = F.col(quote(field.name))
        if targets is not None and field.name not in targets:
            pairs = [(field.name, col)]
        else:
            pairs = _leaves(field.dataType, col, field.name, sep, arrays_as_json)
        for name, c in pairs:
            names.append(name)
            out.append(c.alias(name))
    return df.select(*out)
