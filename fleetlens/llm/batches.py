"""Helpers for operators that work on Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType


def with_computed(
    df: DataFrame, text: str, added: dict[str, DataType], start: Callable[[], Callable[[list[str]], list[list[Any]]]]
) -> DataFrame:
    """Adds columns computed from the texts of each batch, in place of columns of
    the same names.

    ``start()`` runs once per task and returns a function from a list of texts
    (null: empty) to one list of values for each added column.
    """
    kept = [f for f in df.schema.fields if f.name not in added]
    schema = StructType([*kept, *[StructField(n, t) for n, t in added.items()]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        compute = start()
        types = [to_arrow_type(t) for t in added.values()]
        for batch in batches:
            values = compute([t or "" for t in batch.column(text).to_pylist()])
            columns = [batch.column(f.name) for f in kept] + [pa.array(v, t) for v, t in zip(values, types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=[*[f.name for f in kept], *added])

    return df.mapInArrow(run, schema)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and, per text, where it starts (with the
    end of the last one); a null text is empty."""
    filled = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = filled.buffers()
    at = np.frombuffer(offsets, np.int64)[filled.offset : filled.offset + len(filled) + 1]
    if data is None or not len(filled):
        return np.zeros(0, np.uint8), np.zeros(len(filled) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]
