"""Cleansing operators: rename, map and cast, resolve mixed types, drop nulls, filter.

Each operator is one ``select`` (or ``where``) over its input, so Catalyst
collapses a chain of them into a single projection. Operators whose output
schema depends on the data (``resolve_choice``, ``drop_null_fields``) run one
global aggregate first and read back its single row; nothing else reaches the
driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.parse import DECIMAL_NUMBER, WHOLE_NUMBER, text_to, trimmed


def quote(name: str) -> str:
    """A column name quoted for ``F.col``, so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def rename_columns(df: DataFrame, old: str = ".", new: str = "_") -> DataFrame:
    """Replace ``old`` with ``new`` in every column name, keeping case and order.

    Two names that become equal (``a.b`` and ``a_b``), or equal apart from case,
    are an error naming both, because Spark could not tell them apart later.
    """
    names = [c.replace(old, new) for c in df.columns]
    seen: dict[str, str] = {}
    for original, renamed in zip(df.columns, names):
        key = renamed.lower()
        if key in seen:
            raise ValueError(f"columns {seen[key]!r} and {original!r} both become {renamed!r}")
        seen[key] = original
    return df.toDF(*names)


def apply_mapping(
    df: DataFrame,
    mappings: Sequence[tuple[str, str, str, str]],
    on_error: str = "null",
) -> DataFrame:
    """Select, rename and cast by ``(source, source_type, target, target_type)`` tuples.

    Source names match case-insensitively; a missing source gives a typed NULL;
    unmapped columns are dropped; output follows mapping order. Text sources are
    trimmed and parsed strictly (``n/a`` or ``7.5`` for a bigint become NULL);
    ``on_error='fail'`` casts with ANSI errors instead.
    """
    by_lower = {c.lower(): c for c in df.columns}
    types = dict(df.dtypes)
    out: list[Column] = []
    for source, _source_type, target, target_type in mappings:
        name = by_lower.get(source.lower())
        if name is None:
            out.append(F.lit(None).cast(target_type).alias(target))
            continue
        col = F.col(quote(name))
        if on_error == "fail":
            expr = col.cast(target_type)
        elif types[name] == "string":
            expr = text_to(col, target_type)
        else:
            expr = col.try_cast(target_type)
        out.append(expr.alias(target))
    return df.select(*out)


TYPE_ORDER = ("boolean", "long", "double", "string")
_SPARK_TYPE = {"boolean": "boolean", "long": "bigint", "double": "double", "string": "string"}


def _text_kind(t: Column) -> Column:
    lowered = F.lower(t)
    return (
        F.when(lowered.isin("true", "false"), F.lit("boolean"))
        .when(t.rlike(WHOLE_NUMBER), F.lit("long"))
        .when(t.rlike(DECIMAL_NUMBER), F.lit("double"))
        .otherwise(F.lit("string"))
    )


def _variant_kind(v: Column) -> Column:
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull() | (s == "VOID"), F.lit(None))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("long"))
        .when(s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT"), F.lit("double"))
        .otherwise(F.lit("string"))
    )


def _variant_value(v: Column, kind: str) -> Column:
    if kind == "string":
        s = F.schema_of_variant(v)
        return F.when(s == "STRING", F.try_variant_get(v, "$", "string")).otherwise(F.to_json(v))
    return F.try_variant_get(v, "$", _SPARK_TYPE[kind])


def resolve_choice(df: DataFrame, columns: Iterable[str] | None = None, widen: bool = False) -> DataFrame:
    """Turn columns holding several value types into a struct with one field per type.

    Text columns are classed by pattern after trimming (whole and decimal numbers
    together widen to double); ``variant`` columns by their JSON type. The struct
    holds the observed subset of boolean, long, double and string in that order,
    with exactly one field set per non-null value; NULL stays NULL. A column with
    a single observed type becomes that plain type. With ``widen`` whole numbers in
    text are doubles even where no decimal one is seen. One aggregate profiles all
    candidate columns at once.
    """
    types = dict(df.dtypes)
    candidates = [c for c in (columns if columns is not None else df.columns)
                  if types[c] in ("string", "variant")]
    if not candidates:
        return df

    kinds: dict[str, Column] = {}
    for c in candidates:
        col = F.col(quote(c))
        if types[c] == "variant":
            kinds[c] = _variant_kind(col)
        else:
            kinds[c] = F.when(col.isNotNull(), _text_kind(trimmed(col)))
    profile = df.select(*[
        F.count_if(kinds[c] == k).alias(f"{i}:{k}")
        for i, c in enumerate(candidates) for k in TYPE_ORDER
    ]).first()

    projection: list[Column] = []
    for c in df.columns:
        if c not in kinds:
            projection.append(F.col(quote(c)))
            continue
        i = candidates.index(c)
        seen = [k for k in TYPE_ORDER if profile[f"{i}:{k}"] > 0]
        col = F.col(quote(c))
        if types[c] == "string":
            t = trimmed(col)
            if "long" in seen and (widen or "double" in seen):
                seen = [k for k in TYPE_ORDER if k in {*seen, "double"} - {"long"}]
            kind = F.when(col.isNotNull(), _text_kind(t))
            if "double" in seen:
                kind = F.when(kind == "long", F.lit("double")).otherwise(kind)
            values = {k: text_to(t, _SPARK_TYPE[k]) if k != "string" else t for k in seen}
        else:
            kind = _variant_kind(col)
            values = {k: _variant_value(col, k) for k in seen}
        if not seen:
            projection.append(F.lit(None).cast("string").alias(c))
        elif len(seen) == 1:
            projection.append(values[seen[0]].alias(c))
        else:
            fields = [F.when(kind == k, values[k]).cast(_SPARK_TYPE[k]).alias(k) for k in seen]
            projection.append(F.when(kind.isNotNull(), F.struct(*fields)).alias(c))
    return df.select(*projection)


def _leaf_paths(schema: T.StructType, prefix: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    paths: list[tuple[str, ...]] = []
    for field in schema.fields:
        path = (*prefix, field.name)
        if isinstance(field.dataType, T.StructType) and field.dataType.fields:
            paths.extend(_leaf_paths(field.dataType, path))
        else:
            paths.append(path)
    return paths


def _path_col(path: tuple[str, ...]) -> Column:
    col = F.col(quote(path[0]))
    for part in path[1:]:
        col = col.getField(part)
    return col


def drop_null_fields(df: DataFrame, how: str = "all", keep: Iterable[str] = ()) -> DataFrame:
    """Drop fields that are NULL in every row (``how='all'``) or in any row (``how='any'``).

    Descends into structs, dropping their null leaves and any struct left empty.
    Top-level columns named in ``keep`` always stay. An empty input keeps every
    column. ``how='all'`` counts only the leaves that the first rows leave open;
    ``how='any'`` counts the non-null values of every leaf in one aggregate.
    """
    keep = set(keep)
    paths = _leaf_paths(df.schema)
    if not paths:
        return df
    if how == "all":
        return _drop_all_null(df, paths, keep)
    counts = df.select(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(_path_col(p)).alias(f"__{i}") for i, p in enumerate(paths)],
    ).first()
    rows = counts["__rows"]
    if rows == 0:
        return df

    def dropped(i: int) -> bool:
        n = counts[f"__{i}"]
        return n == 0 if how == "all" else n < rows

    doomed = {p for i, p in enumerate(paths) if dropped(i) and p[0] not in keep}
    return _without(df, paths, doomed)


#: Rows that show at once which leaves are in use.
PROBE_ROWS = 1000


def _drop_all_null(df: DataFrame, paths: list[tuple[str, ...]], keep: set[str]) -> DataFrame:
    """``drop_null_fields(how='all')``: the first rows settle most leaves, one aggregate the others.

    Only leaves without a value in the first rows are read in full, all together.
    """
    present = [_path_col(p).isNotNull().alias(str(i)) for i, p in enumerate(paths)]
    first = df.select(*present).take(PROBE_ROWS)
    if not first:
        return df
    unseen = [i for i, p in enumerate(paths) if p[0] not in keep and not any(row[i] for row in first)]
    if not unseen:
        return df
    counts = df.select(*[F.count(_path_col(paths[i])) for i in unseen]).first()
    return _without(df, paths, {paths[i] for i, n in zip(unseen, counts) if n == 0})


def _without(df: DataFrame, paths: list[tuple[str, ...]],
             doomed: set[tuple[str, ...]]) -> DataFrame:
    if not doomed:
        return df
    projection: list[Column] = []
    for field in df.schema.fields:
        top = [p for p in paths if p[0] == field.name]
        gone = [p for p in top if p in doomed]
        if not gone:
            projection.append(F.col(quote(field.name)))
        elif len(gone) == len(top):
            continue
        else:
            col = F.col(quote(field.name))
            for p in gone:
                col = col.dropFields(".".join(quote(x) for x in p[1:]))
            projection.append(col.alias(field.name))
    return df.select(*projection)


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows whose chosen columns (all columns by default) are all NULL."""
    return df.na.drop(how="all", subset=list(subset) if subset else None)
