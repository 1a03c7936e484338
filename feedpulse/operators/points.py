"""Batched matrix operations over DataFrame rows that represent vectors."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from feedpulse.functions import matrices
from feedpulse.functions.expressions import expand_struct
from feedpulse.operators.copies import with_copies

# Limit the chunk size so that matrices fit in the CPU cache. Wide matrices get fewer rows.
_MAX_CHUNK_ROWS = 2000
_MAX_CHUNK_CELLS = 1 << 19


@dataclass(frozen=True)
class Points:
    """A DataFrame whose `source` column is lazily vectorized by `to_matrix` inside each task.

    A post's vector is about ten times the size of its tokens. Pairing the rows with the conversion
    function lets a task embed, assign and aggregate a batch in one step, so vectors are never
    shuffled, cached or passed between processes. Rows are weighted by their `copies` column, or
    by 1 if it is absent.
    """

    frame: DataFrame
    width: int
    source: str
    to_matrix: Callable[[pa.Array], np.ndarray]

    @classmethod
    def from_vectors(
        cls, df: DataFrame, width: int, column: str = "vector"
    ) -> "Points":
        """Create points from an array column of precomputed vectors."""
        return cls(df, width, column, partial(matrices.to_matrix, width=width))

    def over(self, df: DataFrame) -> "Points":
        """Return a copy backed by `df` (e.g. filtered or cached) with the same `source` column."""
        return replace(self, frame=df)

    def derive(
        self, compute: Callable[[np.ndarray], Sequence], schema: str
    ) -> DataFrame:
        """Add the columns in the DDL `schema` by applying `compute` to each chunk's matrix."""
        to_matrix = self.to_matrix
        width = self.width
        names = StructType.fromDDL(schema).names

        def compute_batch(source: pa.Array) -> pa.Array:
            results = (
                compute(to_matrix(chunk))
                for chunk in _split_into_chunks(source, width) or [source]
            )
            return pa.concat_arrays(
                [pa.StructArray.from_arrays(arrays, names) for arrays in results]
            )

        return expand_struct(self.frame, arrow_udf(compute_batch, schema)(self.source))

    def total(
        self, summarize: Callable[..., np.ndarray], *columns: Column | str
    ) -> np.ndarray:
        """Sum `summarize(matrix, copies, *columns)` over all batches.

        The summary must have a fixed shape. Each task computes a partial sum and a shuffle merges
        these element-wise, so the driver collects one summary regardless of the number of tasks.
        """
        to_matrix, width = self.to_matrix, self.width
        empty_columns = [np.zeros(0, dtype=np.int64)] * (1 + len(columns))
        shape = summarize(np.zeros((0, self.width)), *empty_columns).shape

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            summary = np.zeros(shape)
            for batch in batches:
                for chunk in _split_into_chunks(batch, width):
                    source, *numeric_cols = chunk.columns
                    summary += summarize(
                        to_matrix(source), *[col.to_numpy() for col in numeric_cols]
                    )
            indices = np.flatnonzero(summary)
            yield pa.record_batch({"cell": indices, "value": summary.ravel()[indices]})

        inputs = with_copies(self.frame).select(self.source, "copies", *columns)
        partial_sums = inputs.mapInArrow(sum_partition, "cell bigint, value double")
        sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
        summary = np.zeros(shape)
        summary.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
        return summary


def _split_into_chunks(rows: pa.Array | pa.RecordBatch, width: int) -> list:
    """Split `rows` into chunks that keep matrices small regardless of batch size and `width`."""
    chunk_size = max(min(_MAX_CHUNK_ROWS, _MAX_CHUNK_CELLS // width), 1)
    return [rows.slice(start, chunk_size) for start in range(0, len(rows), chunk_size)]
