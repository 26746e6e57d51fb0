"""Small helpers for building column expressions."""

import json
import operator
from collections.abc import Callable, Collection, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_json,
    isnotnull,
    isnull,
    lit,
    transform,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def sum_of(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def all_present(columns: Iterable[ColumnOrName]) -> Column:
    return all_of(isnotnull(column) for column in columns)


def double_array_literal(values: Iterable[float]) -> Column:
    """Build an ``array<double>`` literal with a single JVM call instead of several per element."""
    return expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")


def nested_int_array_literal(lists: Iterable[Iterable[int]]) -> Column:
    """Build an ``array<array<int>>`` literal without per-element JVM calls."""
    return from_json(lit(json.dumps(list(map(list, lists)))), "array<array<int>>")


def null_safe_isin(column: ColumnOrName, values: Collection) -> Column:
    """Like ``isin``, but ``None`` in ``values`` matches null. Supports partition pruning."""
    matches = as_column(column).isin([value for value in values if value is not None])
    return matches | isnull(column) if None in values else matches


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` or a nested lambda reuses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(name: str, existing_names: Iterable[str]) -> str:
    """Return a helper column name that does not collide with any existing name, ignoring case."""
    lowercase_names = {existing.lower() for existing in existing_names}
    while name.lower() in lowercase_names:
        name += "_"
    return name


def typed_literals(values: dict, /, **types: str) -> list[Column]:
    """Return the values named in ``types`` as literal columns of those types. Nulls are typed too."""
    return [
        lit(values[name]).cast(data_type).alias(name)
        for name, data_type in types.items()
    ]
