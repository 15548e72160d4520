"""Helpers for running this package's Python code on Spark executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import playtally
from playtally.session import scratch_path
from playtally.sources.files import write_bytes

_BATCH_ROWS = 256
_BATCH_BYTES = 8 << 20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute playtally to the executors once per application, so they do not need it installed."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(playtally.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    zip_path = f"{scratch_path(spark, 'library')}.zip"
    write_bytes(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _shipped_contexts.add(spark.sparkContext)


def iter_values(column: pa.Array | pa.ChunkedArray) -> Iterator[Any]:
    """Yield a column's values as Python objects, converting in small batches to limit memory use."""
    for start in range(0, len(column), _BATCH_ROWS):
        yield from column.slice(start, _BATCH_ROWS).to_pylist()


def apply_text_udf(
    spark: SparkSession, func: Callable[[str], Any], return_type: str
) -> Column:
    """Apply `func` to each row's full `text`. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return apply_batch_udf(
        spark, lambda texts: map(func, iter_values(texts)), return_type
    )


def apply_batch_udf(
    spark: SparkSession, func: Callable[[pa.Array], Iterable[Any]], return_type: str
) -> Column:
    """Like `apply_text_udf`, but `func` takes a batch (a few MB) of full texts and returns one result per text."""
    ship_library(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def for_each_text(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(func(batch), arrow_type)
                for batch in _split_batches(texts.fill_null(""))
            ]
        )

    return F.arrow_udf(for_each_text, spark_type)(F.make_valid_utf8("text"))


def _split_batches(texts: pa.Array) -> Iterator[pa.Array]:
    batch_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // _BATCH_BYTES
    starts = np.flatnonzero(np.diff(batch_ids)) + 1
    return (texts[start:end] for start, end in pairwise([0, *starts, len(texts)]))


def to_binary_array(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split `values` at the indices in `starts` and return an Arrow binary array with one element per slice."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )
