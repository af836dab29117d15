"""Reading the corpus tables and mapping functions over blocks of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters that separate words: the space, tab, line feed, vertical tab,
#: form feed and carriage return.
SPACES = " \t\n\x0b\x0c\r"

#: Text bytes that one numpy pass works on; a longer document is a block of its own.
BLOCK_BYTES = 2_000_000
#: Texts in a block at most.
BLOCK_TEXTS = 10_000


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def without(docs: DataFrame, *names: str) -> DataFrame:
    """``docs`` without columns called like the operator's own results."""
    taken = {n.lower() for n in names}
    return docs.select([F.col(f"`{c}`") for c in docs.columns if c.lower() not in taken])


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Slices of the batches with about BLOCK_BYTES of text, and their texts with NULL as empty."""
    for batch in batches:
        texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)), "")
        if not len(texts):
            continue
        total = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(texts):
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + BLOCK_BYTES, side="right")))
            end = min(end, start + BLOCK_TEXTS)
            yield batch.slice(start, end - start), texts.slice(start, end - start)
            start = end


def map_texts(docs: DataFrame, function: Callable[[list[pa.Array], pa.Array], list], schema: str,
              carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Rows that ``function`` makes of blocks of texts, on the executors.

    ``function`` gets the carried columns and the texts of a block and returns
    the arrays of the result's columns, in the order of ``schema``.
    """
    from pyspark.sql.types import StructType
    from pyspark.sql.pandas.types import to_arrow_schema

    result = to_arrow_schema(StructType.fromDDL(schema))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            arrays = function([batch.column(i) for i in range(len(carry))], texts)
            yield pa.RecordBatch.from_arrays(
                [a.cast(f.type) if isinstance(a, pa.Array) else pa.array(a, type=f.type)
                 for a, f in zip(arrays, result, strict=True)], schema=result)

    return docs.select(*[F.col(f"`{c}`") for c in carry], "text").mapInArrow(rows, schema)
