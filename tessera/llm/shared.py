"""Small helpers that the text operators share."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import checkpoint_dir

KINDS = {"long": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType(),
         "binary": T.BinaryType(), "boolean": T.BooleanType()}


def struct(**fields: str) -> T.StructType:
    """Struct type from field names and the short names of their types."""
    return T.StructType([T.StructField(name, KINDS[kind]) for name, kind in fields.items()])


def persisted(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: a lost executor costs at most the tasks that read
    the written table, never the work behind it. The table stays, because the
    returned DataFrame is read lazily.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/tessera-llm/{label}-{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_remembered: dict[tuple, object] = {}


def remembered(make: Callable[[str], object], path: str) -> object:
    """``make(path)``, which a Python worker keeps for its next batches and tasks.

    Python workers outlive their tasks. So that the memories of different operators
    don't add up, each worker keeps only the one that it used last.
    """
    if (make, path) not in _remembered:
        forget()
        _remembered[make, path] = make(path)
    return _remembered[make, path]


def forget() -> None:
    """Drop what the worker remembers, and give memory that isn't in use back to the machine."""
    if _remembered:
        _remembered.clear()
        gc.collect()
    release()


def release() -> None:
    """Give memory that isn't in use back to the machine."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def raw_texts(texts: pa.Array, keep: bool = False) -> list[bytes]:
    """UTF-8 bytes of each text; a null becomes empty.

    Unless ``keep`` is set, what earlier batches held and what operators :func:`remembered` is given back first.
    """
    if not keep:
        forget()
    return [raw or b"" for raw in texts.cast(pa.binary()).to_pylist()]


def evaluated_once(function: Callable[..., pa.Array], kind: T.DataType) -> Callable[..., Column]:
    """Arrow function that runs once for each row.

    Spark copies a deterministic function into every filter and column that
    uses its result, and would run it for each.
    """
    return F.arrow_udf(function, kind).asNondeterministic()
