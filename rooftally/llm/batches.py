"""Arrow UDF helpers that derive new columns from one source column in size-bounded slices."""

import itertools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_SIZE = 2_000_000

# Returns one array per output column, each the same length as the input slice.
BatchFunction = Callable[[pa.Array], Sequence]


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `size` bytes or list elements, never splitting a value."""
    boundaries = (
        np.flatnonzero(
            np.diff(np.cumsum(_value_lengths(values), dtype=np.int64) // size)
        )
        + 1
    )
    for start, stop in itertools.pairwise([0, *boundaries, len(values)]):
        if stop > start:
            yield values[start:stop]


def with_computed_columns(
    df: DataFrame,
    source: Column | str,
    ddl: str,
    make_batch_fn: Callable[[], BatchFunction],
) -> DataFrame:
    """Add the columns in `ddl`, computed from `source`, replacing any of the same name.

    `make_batch_fn` runs once per task. Only `source` is serialized to Python; the other columns
    stay in the JVM.
    """
    output_schema = StructType.fromDDL(ddl)
    fields = list(to_arrow_schema(output_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            for values in iter_slices(batch):
                arrays = [
                    _to_arrow_array(column, field.type)
                    for column, field in zip(batch_fn(values), fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
            # Python workers are reused across tasks, and Arrow would otherwise retain the memory
            # allocated for their largest batch.
            pa.default_memory_pool().release_unused()

    # Wrap the UDF in a generator so the optimizer cannot duplicate the call in downstream filters
    # and projections.
    computed = F.inline(F.array(F.arrow_udf(process_batches, output_schema)(source)))
    return df.select(*columns_except(df, *output_schema.names), computed)


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns except `names`, backtick-quoted to handle special characters."""
    return [
        F.col("`" + name.replace("`", "``") + "`") for name in df.drop(*names).columns
    ]


def to_list_array(values: np.ndarray, lengths: Sequence[int]) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])


def narrow(numbers: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that fits them."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))


def _value_lengths(values: pa.Array) -> np.ndarray:
    """Return the length of each string (in bytes) or list. Structs use their first field."""
    if pa.types.is_struct(values.type):
        return _value_lengths(values.field(0))
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def _to_arrow_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
