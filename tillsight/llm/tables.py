"""Shared helpers: streaming texts through Python tasks, and storing tables."""

from __future__ import annotations

import ctypes
import sys
import types
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.plans.storage import checkpoint_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder all executors share, and read it back.

    Cuts the lineage: losing an executor later costs a re-read of files.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ids_and_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text; a null text becomes the empty text."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )


#: Bytes that Spark hands a Python task at a time, save where one row is longer.
BATCH_BYTES = 8_000_000
#: Rows and bytes up to which a table is sent to every task.
MAX_SENT_ROWS, MAX_SENT_BYTES = 1_000_000, 64_000_000


def sent_if_small(rows: DataFrame) -> DataFrame:
    """Have a stored table sent to every task when it is small enough.

    Lists and texts count with their real length, other values as 8 bytes.
    """
    sizes = {"string": F.octet_length, "binary": F.octet_length, "array": lambda c: F.size(c) * 16}
    size = sum((F.coalesce(sizes.get(f.dataType.typeName(), lambda _: F.lit(8))(f"`{f.name}`"), F.lit(0)) + 8 for f in rows.schema), F.lit(0))
    n, n_bytes = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    return F.broadcast(rows) if n <= MAX_SENT_ROWS and n_bytes <= MAX_SENT_BYTES else rows


def without(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among those of ``unwanted``, with all their columns."""
    ids = stored(unwanted.select(F.col("doc_id").alias("unwanted_id")).distinct(), "unwanted-ids")
    return docs.join(sent_if_small(ids), docs["doc_id"] == ids["unwanted_id"], "left_anti")


def map_texts(
    docs: DataFrame,
    start: Callable[[], Callable[[list, list], Iterable[dict]]],
    schema: str,
) -> DataFrame:
    """Run a Python function over batches of (id, text), streaming.

    ``start`` is called once per task and returns the function that takes a
    batch's ids and texts and yields tables of columns (name to values).
    Every column of ``docs`` before ``text`` is passed in ``ids`` as a list;
    with one such column, its values are.

    Spark bounds batches by rows alone unless told otherwise, so the session's
    Arrow batches are limited to ``BATCH_BYTES``: texts may be long.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    spark_schema = docs.sparkSession.createDataFrame([], schema).schema
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(spark_schema)

    def worked_through(batches: Iterator[pa.RecordBatch], work: Callable) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(i).to_pylist() for i in range(batch.num_columns - 1)]
            texts = batch.column(batch.num_columns - 1).to_pylist()
            for out in work(keys[0] if len(keys) == 1 else keys, texts):
                yield pa.RecordBatch.from_arrays(
                    [_column(out[f.name], f.type) for f in arrow], schema=arrow
                )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "tillsight_worker_memory" in sys.modules:
            sys.modules["tillsight_worker_memory"].wanted = False
        work = [start()]
        _drop_unwanted_memory()
        release_memory()
        yield from worked_through(batches, work.pop())
        release_memory()  # what the function held is free by now

    return docs.mapInArrow(run, schema)


def release_memory() -> None:
    """Hand freed memory back: Spark reuses its Python workers for other tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
    if trim:
        trim(0)


def _column(values, kind: pa.DataType) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values, kind)


def worker_memory(name: str) -> dict:
    """A dictionary that outlives a task, as Spark reuses its Python workers.

    A worker keeps one only: it is dropped when another name is asked for, or
    when a task of ``map_texts`` starts that asks for none.
    """
    kept = sys.modules.setdefault("tillsight_worker_memory", types.ModuleType("memory"))
    if vars(kept).get("name") != name:
        kept.name, kept.entries = name, {}
    kept.wanted = True
    return kept.entries


def _drop_unwanted_memory() -> None:
    kept = sys.modules.get("tillsight_worker_memory")
    if kept and not kept.wanted:
        kept.name, kept.entries = None, {}
