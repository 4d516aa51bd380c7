"""Column helpers for predicates, null handling and lookups."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def holds(condition: Column) -> Column:
    """Coalesce a null `condition` to false, so that negating it gives the exact complement."""
    return F.coalesce(condition, F.lit(False))


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this supports predicate pushdown."""
    return all_of(map(F.isnotnull, columns))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row. Conditions must be non-null."""
    return reduce(operator.add, (condition.cast("int") for condition in conditions))


def count_nulls(columns: Iterable[str]) -> Column:
    return count_true(F.isnull(name) for name in columns)


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up `key` in a small literal `mapping`; null if the key is missing."""
    map_col = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(map_col, key)


def nulls_last_sort_key(*values: Column | str) -> Column:
    """Build a composite sort key for `min` and `min_by`: each value ascending, nulls last."""
    columns = [F.col(value) if isinstance(value, str) else value for value in values]
    parts = [part for column in columns for part in (column.isNull(), column)]
    return F.struct(*(part.alias(f"part_{index}") for index, part in enumerate(parts)))
