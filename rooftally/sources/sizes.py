"""In-memory size estimation. File size is a poor proxy, as Parquet may compress data 100x."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

# Each value occupies one slot of this size, as does a row's null bitmap.
SLOT_BYTES = 8


class TableSize(NamedTuple):
    """A table's row count and the total bytes of its string, binary and collection values."""

    rows: int
    variable_bytes: int

    def decoded_bytes(self, schema: StructType) -> int:
        """Return an upper bound on the in-memory size of any selection from the table with `schema`."""
        has_variable_width = any(
            _variable_bytes_sql(field.dataType, field.name) for field in schema
        )
        return (
            self.rows * _fixed_bytes(schema) + self.variable_bytes * has_variable_width
        )


def build_size_aggregates(schema: StructType) -> list[Column]:
    """Build the aggregate expressions that compute the `TableSize` fields for `schema`."""
    terms = (
        _variable_bytes_sql(field.dataType, _quote_identifier(field.name))
        for field in schema
    )
    total_sql = f"coalesce(sum({_sum_sql(terms) or '0L'}), 0L)"
    return [F.expr("count(1) AS rows"), F.expr(f"{total_sql} AS variable_bytes")]


def _fixed_bytes(data_type: DataType) -> int:
    fields = data_type if isinstance(data_type, StructType) else ()
    return SLOT_BYTES + sum(_fixed_bytes(field.dataType) for field in fields)


def _variable_bytes_sql(data_type: DataType, value_sql: str) -> str:
    """Build SQL for the variable-width bytes of `value_sql`; empty for fixed-width types."""
    match data_type:
        case StringType() | BinaryType():
            size_sql = f"octet_length({value_sql})"
        case StructType():
            return _sum_sql(
                _variable_bytes_sql(
                    field.dataType, f"{value_sql}.{_quote_identifier(field.name)}"
                )
                for field in data_type
            )
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            return _variable_bytes_sql(
                ArrayType(entry_type), f"map_entries({value_sql})"
            )
        case ArrayType():
            size_sql = (
                f"array_size({value_sql}) * {_fixed_bytes(data_type.elementType)}L"
            )
            if element_size_sql := _variable_bytes_sql(
                data_type.elementType, "element"
            ):
                size_sql = f"aggregate({value_sql}, {size_sql}, (total, element) -> total + {element_size_sql})"
        case _:
            return ""
    return f"coalesce({size_sql}, 0L)"


def _sum_sql(terms: Iterable[str]) -> str:
    return " + ".join(filter(None, terms))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
