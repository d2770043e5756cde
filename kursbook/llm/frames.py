"""Helpers for steps that compute columns from whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


def add_columns(df: DataFrame, inputs: Sequence[str], added: str, step: Callable[..., Sequence[pa.Array]]) -> DataFrame:
    """``df`` with the columns of the schema string ``added``, which ``step`` makes from the input columns of a batch.

    A column of ``df`` that has the name of an added one is replaced.
    """
    new = T.StructType.fromDDL(added)
    keep = [f for f in df.schema if f.name not in new.names]
    at = [df.columns.index(f.name) for f in keep]
    reads = [df.columns.index(name) for name in inputs]
    types = [to_arrow_type(f.dataType) for f in new]
    names = [f.name for f in keep] + new.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            made = step(*(batch.column(i) for i in reads))
            made = [x if isinstance(x, pa.Array) and x.type == t else pa.array(x, t) for x, t in zip(made, types)]
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in at] + made, names)

    return df.mapInArrow(run, T.StructType([*keep, *new]))
