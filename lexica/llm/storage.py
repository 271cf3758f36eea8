"""Intermediate tables in the folder that all executors share, and sums of arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lexica.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and continue from the written table.

    Later passes read the same rows instead of computing them again, also after
    an executor is lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def summed(parts: DataFrame, dtype: str, length: int, tasks: int = 16) -> np.ndarray:
    """Add up arrays that tasks return in pieces, without gathering them in one place.

    ``parts`` has the columns ``piece`` (int) and ``numbers`` (binary, the piece's
    values as ``dtype``).  Pieces are dealt to tasks by number and added there, so
    only one finished array of ``length`` values reaches the driver.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, numbers in zip(batch["piece"].to_pylist(), batch["numbers"]):
                values = np.frombuffer(numbers.as_buffer(), dtype)
                totals[piece] = totals[piece] + values if piece in totals else values.copy()
        yield pa.record_batch({
            "piece": pa.array(list(totals), pa.int32()),
            "numbers": pa.array([x.tobytes() for x in totals.values()], pa.binary()),
        })

    rows = parts.repartition(tasks, "piece").mapInArrow(add, "piece int, numbers binary").collect()
    pieces = [np.frombuffer(bytes(row["numbers"]), dtype) for row in sorted(rows, key=lambda row: row["piece"])]
    return np.concatenate(pieces) if pieces else np.zeros(length, dtype)


def pieces(values: np.ndarray, count: int) -> pa.RecordBatch:
    """One task's array as rows for ``summed``, cut into ``count`` pieces."""
    return pa.record_batch({
        "piece": pa.array(range(count), pa.int32()),
        "numbers": pa.array([x.tobytes() for x in np.split(values.ravel(), count)], pa.binary()),
    })
