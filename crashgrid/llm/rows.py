"""Row-wise Python over Arrow batches, one struct of results per row.

Operators that read texts in Python share this: rows stay where Spark has put
them, a task holds one slice of a batch at a time, and every result lands in
one struct column, so result names never clash with columns of the input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from crashgrid.session import materialize

SLICE_BYTES = 2_000_000
FILE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def column(name: str) -> Column:
    """The column of exactly this name, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def fresh_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def store(df: DataFrame) -> DataFrame:
    """``df`` written once and read back.  The shuffle files behind it go as soon as it is written."""
    conf = df.sparkSession.conf
    before = conf.get(FILE_CLEANUP, "false")
    conf.set(FILE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(FILE_CLEANUP, before)


def slices(batch: pa.RecordBatch, text_at: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that a slice's texts hold about ``SLICE_BYTES``; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text_at)), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def add_results(docs: DataFrame, inputs: list[str], name: str, result: StructType,
                start: Callable[[], Callable], carry: list[str] | None = None) -> DataFrame:
    """``docs`` with a struct column ``name`` computed from the ``inputs`` columns.

    ``start()`` runs once per task and returns the function that is given one
    list of values per input column (the first holds the texts) and returns one
    sequence per field of ``result``.  ``carry`` names the columns to keep, all
    by default; a narrow list keeps texts out of the way back to the JVM.
    """
    kept = docs.columns if carry is None else carry
    source = docs.select(*[column(c).alias(fresh_name(docs, f"input {i}")) for i, c in enumerate(inputs)], *[column(c) for c in kept])
    schema = StructType([*(docs.schema[c] for c in kept), StructField(name, result)])
    n = len(inputs)
    fields = [pa.field(f.name, to_arrow_type(f.dataType)) for f in result.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = start()
        for batch in batches:
            for part in slices(batch, 0):
                values = step(*(part.column(i).to_pylist() for i in range(n)))
                made = pa.StructArray.from_arrays([pa.array(v, f.type) for v, f in zip(values, fields)], fields=fields)
                yield pa.RecordBatch.from_arrays([*part.columns[n:], made], [*kept, name])

    return source.mapInArrow(run, schema)
