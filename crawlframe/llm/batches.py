"""Running a function over whole texts, in Arrow batches of bounded size.

Operators that need Python read texts through :func:`map_texts`. Rows are never
grouped for it, so a hot key does not matter, and a worker holds one slice of a
batch at a time: a few megabytes, or one text if that is longer.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20


def ship_by_value(module_name: str) -> None:
    """Send a module's functions to the workers by value, so nodes need not have this package."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


ship_by_value(__name__)


def slices(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts in column 1 of each slice hold about ``limit`` bytes."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def map_texts(docs: DataFrame, schema: str, make: Callable[[], Callable], id_col: str = "doc_id",
              text_col: str = "text", extra: tuple[str, ...] = ()) -> DataFrame:
    """Apply a function to every text and return its columns beside the id.

    ``make`` runs once per task and returns the function, which takes the list
    of texts of a slice (null as None), then one list per column of ``extra``,
    and returns one list or array per column of ``schema`` after the id.
    Other columns of ``docs`` are not read, so their names cannot clash.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    columns = [F.col(id_col).alias("id"), F.col(text_col).alias("text")]
    columns += [F.col(c).alias(f"extra_{i}") for i, c in enumerate(extra)]

    def run(batches):
        apply = make()
        for part in slices(batches):
            values = apply(*(part.column(i).to_pylist() for i in range(1, part.num_columns)))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *(pa.array(v, type=t) for v, t in zip(values, types))], names=names)

    out = docs.sparkSession.createDataFrame([], f"{id_col} {id_type}, {schema}").schema
    from pyspark.sql.pandas.types import to_arrow_type
    names, types = out.fieldNames(), [to_arrow_type(f.dataType) for f in out.fields[1:]]
    return docs.select(*columns).mapInArrow(run, out)
