"""Adapters that run user Python functions inside Spark tasks.

Both adapters move data between the JVM and Python in Arrow batches, never row by row
through pickling, and ship the user function by value so executors need not have the
defining module installed.

- :func:`struct_udf` packs columns into one struct argument for a scalar function.
- :func:`emit_records` runs a per-record callback that may emit or drop each record.

Native expressions are always faster; use these only for logic that built-in functions
cannot express.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType


def _ship_by_value(fn: Callable) -> None:
    module = sys.modules.get(getattr(fn, "__module__", "") or "")
    if module is not None and module.__name__.split(".")[0] in {"lakeshelf", "__main__"}:
        from pyspark import cloudpickle

        if module.__name__ != "__main__":
            cloudpickle.register_pickle_by_value(module)


def struct_udf(fn: Callable, columns: list[str], return_type: DataType | str) -> Column:
    """A column computed by ``fn(values)``, where ``values`` is the tuple of ``columns``.

    The columns travel packed in one struct; ``fn`` unpacks them by position. Nulls arrive
    as ``None``; ``fn`` decides what they give.
    """
    _ship_by_value(fn)

    def call(packed):
        return fn(tuple(packed) if packed is not None else (None,) * len(columns))

    udf = F.udf(call, return_type, useArrow=True)
    return udf(F.struct(*[F.col(c) for c in columns]))


def emit_records(
    df: DataFrame, callback: Callable[[dict, Callable[[dict], None]], None], schema: StructType | None = None
) -> DataFrame:
    """Run ``callback(record, emit)`` for each row; rows passed to ``emit`` form the output.

    A record is a ``dict`` of column name to value, with ``None`` for null. Emitted records
    must match ``schema`` (the input schema by default). Work is per partition, in Arrow
    batches, so no data passes through the driver.
    """
    _ship_by_value(callback)
    out_schema = schema or df.schema
    arrow_schema = to_arrow_schema(out_schema)

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            emitted: list[dict] = []
            for record in batch.to_pylist():
                callback(record, emitted.append)
            if emitted:
                yield pa.RecordBatch.from_pylist(emitted, schema=arrow_schema)

    return df.mapInArrow(run, out_schema)
