"""Running numpy code over the rows of a DataFrame, a bounded number of bytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ludorank.functions.arrays import chunk_by_size
from ludorank.llm.common.text import Texts

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[np.ndarray | pa.Array | Sequence]

# Work arrays are ten or more times the size of the text; this keeps them near the CPU caches.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 14


def map_batches(
    rows: DataFrame,
    compute: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """`mapInArrow` for a function that yields plain columns, which are cast to the schema."""
    declared = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(declared)

    def typed(batches: Batches) -> Batches:
        for columns in compute(batches):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    return rows.mapInArrow(typed, declared)


def map_texts(
    docs: DataFrame,
    compute: Callable[[Texts], Columns],
    schema: str,
    carry: Sequence[str] = ("doc_id",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Compute columns from each text alone, without a shuffle.

    The `carry` columns come first, in a struct `doc`, so their names cannot clash with new ones.
    """
    rows = docs.select(
        struct(*carry).alias("doc"), col("text").cast("string").alias("text")
    )

    def beside_docs(batches: Batches) -> Iterator[Columns]:
        for part, texts in text_slices(batches, slice_bytes):
            yield [part["doc"], *compute(texts)]

    fields = [rows.schema["doc"], *StructType.fromDDL(schema)]
    return map_batches(rows, beside_docs, StructType(fields))


def text_slices(
    batches: Batches, slice_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Runs of rows with at most `slice_bytes` of `text`, or one longer row, and their texts."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for rows in chunk_by_size(
            np.maximum(sizes, -(-slice_bytes // max_rows)), slice_bytes
        ):
            yield batch[rows], Texts.from_arrow(batch["text"][rows])


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by an integer `key` anew, so that none splits a key's rows."""
    waiting: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group or (waiting and waiting[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*waiting, batch[:last_group]])
            waiting = []
        waiting.append(batch[last_group:])
    if waiting:
        yield pa.concat_batches(waiting)


def to_python_list(column: pa.Array) -> list:
    """`to_pylist` for text, or numbers without nulls, in a tenth of the time."""
    return column.to_numpy(zero_copy_only=False).tolist()
