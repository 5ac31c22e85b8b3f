"""Flattening nested records, whatever their schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _leaves(schema: T.StructType, parent: Column | None, path: tuple[str, ...]) -> list[tuple[tuple[str, ...], Column]]:
    found = []
    for field in schema:
        # Backticks keep a name that holds a dot from being read as a path.
        quoted = f"`{field.name.replace('`', '``')}`"
        column = F.col(quoted) if parent is None else parent.getField(field.name)
        here = (*path, field.name)
        if isinstance(field.dataType, T.StructType):
            found += _leaves(field.dataType, column, here)
        else:
            found.append((here, column))
    return found


def flatten_nested(df: DataFrame, separator: str = ".") -> DataFrame:
    """Turn the fields of nested structs, however deep, into columns named ``parent<separator>child``.

    Arrays and maps stay whole, a null struct gives null in each of its columns,
    and a struct without fields gives no column.  Two fields that would get the
    same name are an error.  It is one projection, so scans still read only the
    nested fields that a later step uses.
    """
    leaves = [(separator.join(path), column) for path, column in _leaves(df.schema, None, ())]
    names = [name for name, _ in leaves]
    clashing = sorted({name for name in names if names.count(name) > 1})
    if clashing:
        raise ValueError(f"flattening gives several columns the same name: {', '.join(clashing)}")
    return df.select(*(column.alias(name) for name, column in leaves))
