"""Run vectorized Python kernels on text inside Spark tasks, in blocks of bounded size.

A kernel takes the block's input columns as Arrow arrays and returns its output columns in order. A block holds
about `block_bytes` of text, or a single oversized text, so task memory doesn't depend on partition size.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Kernel = Callable[..., Sequence[np.ndarray | pa.Array | list]]

BLOCK_BYTES = 2**21

# Fixed per-row overhead added to the text size, which also caps the number of rows per block.
_ROW_BYTES = 256


def with_kernel_columns(
    df: DataFrame,
    kernel: Kernel,
    output_ddl: str,
    *inputs: Column | str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the `output_ddl` columns, computed per row by `kernel`. Only the `inputs` columns are sent to Python."""
    struct = StructType.fromDDL(output_ddl)
    schema = to_arrow_schema(struct)

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        results = [
            _to_record_batch(kernel(*block), schema)
            for block in split_into_blocks(columns, block_bytes)
        ]
        return pa.concat_batches(results).to_struct_array()

    # The explode blocks predicate pushdown, so filtering on a new column doesn't make Spark run the kernel twice.
    result_col = unique_column_name(df, "result")
    result_df = df.withColumn(
        result_col, explode(array(arrow_udf(apply_kernel, struct)(*inputs)))
    )
    return result_df.withColumns(
        {name: col(result_col)[name] for name in struct.names}
    ).drop(result_col)


def flat_map_blocks(
    df: DataFrame, kernel: Kernel, output_ddl: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Apply `kernel` to each block. It receives all columns of `df` and may return any number of rows."""
    schema = to_arrow_schema(StructType.fromDDL(output_ddl))

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in split_into_blocks(batch.columns, block_bytes):
                yield _to_record_batch(kernel(*block), schema)

    return df.mapInArrow(apply_kernel, output_ddl)


def split_into_blocks(
    columns: Sequence[pa.Array], block_bytes: int = BLOCK_BYTES
) -> Iterator[list[pa.Array]]:
    """Split the columns of a batch at row boundaries into blocks of about `block_bytes`."""
    row_sizes = np.full(len(columns[0]), _ROW_BYTES) + sum(
        map(_estimate_value_bytes, columns)
    )
    end_offsets = np.cumsum(row_sizes)
    start = 0
    while start < len(end_offsets):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets,
                    end_offsets[start] - row_sizes[start] + block_bytes,
                    "right",
                )
            ),
        )
        yield [column.slice(start, stop - start) for column in columns]
        start = stop


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def _estimate_value_bytes(column: pa.Array) -> np.ndarray | int:
    if column.type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
    if pa.types.is_list(column.type):
        return pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64) * 8
    return 0


def _to_record_batch(
    columns: Sequence[np.ndarray | pa.Array | list], schema: pa.Schema
) -> pa.RecordBatch:
    arrays = [
        (
            pa.array(column, field.type)
            if isinstance(column, list)
            else pa.array(column).cast(field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)
