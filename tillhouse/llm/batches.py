"""Pass texts to Python UDFs in slices small enough to bound each worker's memory."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.llm.arrays import sizes_to_offsets, is_run_start

SLICE_BYTES = 2**19


def iter_text_slices(
    texts: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[tuple[slice, list[str]]]:
    """Yield ``(row_slice, texts)`` in chunks of about ``limit`` bytes.

    Texts are never split, and nulls become empty strings.
    """
    raw = texts.cast(pa.large_binary()).fill_null(b"")
    byte_offsets = sizes_to_offsets(pc.binary_length(raw).to_numpy() + 1)[:-1]
    boundaries = [*np.flatnonzero(is_run_start(byte_offsets // limit)), len(raw)]
    for row_slice in map(slice, boundaries, boundaries[1:]):
        yield row_slice, [
            text.decode(errors="replace") for text in raw[row_slice].to_pylist()
        ]


def make_text_udf(
    func: Callable[..., pa.Array | list], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func(texts, *other_columns)`` one slice at a time."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for row_slice, texts in iter_text_slices(columns[0]):
            values = func(texts, *(column[row_slice] for column in columns[1:]))
            is_list = isinstance(values, list)
            results.append(
                pa.array(values, arrow_type) if is_list else values.cast(arrow_type)
            )
        return pa.concat_arrays(results)

    return arrow_udf(apply, spark_type)
