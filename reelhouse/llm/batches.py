"""Running a function over the texts of a table, a megabyte at a time."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from reelhouse.llm.words import SLICE_BYTES, slices

Compute = Callable[[pa.Array], Sequence]


def with_results(frame: DataFrame, columns: Sequence[str], fields: str, compute: Compute, text: str = "text") -> DataFrame:
    """`columns` of every row and what `compute` returns for its text, one value per field.

    Only the named columns are read, so others cannot clash with the results.
    """
    schema = StructType([*frame.select(*columns).schema.fields, *StructType.fromDDL(fields).fields])
    names = schema.names

    def run(batches):
        for batch in batches:
            for part in slices(batch, text):
                values = [v if isinstance(v, pa.Array) else pa.array(v) for v in compute(part.column(text))]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in columns), *values], names)

    return frame.select(*dict.fromkeys([*columns, text])).mapInArrow(run, schema)


def keep_rows(frame: DataFrame, keep: Callable[[pa.Array], Sequence[bool]], text: str = "text") -> DataFrame:
    """The rows, unchanged and with all their columns, whose text `keep` accepts."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, text):
                yield part.filter(pa.array(keep(part.column(text)), pa.bool_()))

    return frame.mapInArrow(run, frame.schema)


def packed(text: str = "text") -> Column:
    """The column's texts, compressed: a join sends whole texts over the network and through local disks.

    Spark may not move the compression behind the join, as it could for a deterministic function.
    """

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([zlib.compress(t.as_buffer(), 1) if t.is_valid else None for t in texts], pa.binary())

    return F.arrow_udf(run, BinaryType()).asNondeterministic()(text).alias(text)


def unpacked(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Parts of a batch with the texts that `packed` has compressed, about a megabyte of text each."""
    column = batch.schema.get_field_index(text)
    as_it_is = pc.CastOptions(pa.string(), allow_invalid_utf8=True)
    texts, size, first = [], 0, 0
    for i, value in enumerate(batch.column(column), 1):
        texts.append(zlib.decompress(value.as_buffer()) if value.is_valid else None)
        size += len(texts[-1] or b"")
        if size >= SLICE_BYTES or i == batch.num_rows:
            columns = batch.slice(first, i - first).columns
            columns[column] = pa.array(texts, pa.binary()).cast(options=as_it_is)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)
            texts, size, first = [], 0, i
