"""Row-wise text functions as Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from velomart.llm.words import slices


def map_texts(docs: DataFrame, function: Callable[[pa.RecordBatch], list[pa.Array]], added: str,
              returned: Iterable[str] = ("doc_id",), text: str = "text",
              after: Callable[[], None] | None = None) -> DataFrame:
    """The ``returned`` columns of ``docs`` and those that ``function`` makes of some rows.

    ``function`` gets batches with a few megabytes of ``text`` and returns the columns named in
    the schema ``added``.  An added column takes the place of a returned one with its name.
    ``after`` is called at the end of each task: a Python process outlives its tasks, and what it
    remembers would take memory from the next stage.
    """
    fresh = T.StructType.fromDDL(added)
    carried = [c for c in returned if c not in fresh.names]
    source = docs.select(*carried, *[text] * (text not in carried))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for batch in batches:
                for part in slices(batch, text):
                    yield pa.RecordBatch.from_arrays([*(part.column(c) for c in carried), *function(part)],
                                                     names=[*carried, *fresh.names])
        finally:
            if after:
                after()
    return source.mapInArrow(run, T.StructType([*(source.schema[c] for c in carried), *fresh]))
