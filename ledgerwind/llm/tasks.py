"""Helpers for running NumPy and Arrow code in Spark tasks, on batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from ledgerwind.llm.ragged import run_offsets
from ledgerwind.sources import storage
from ledgerwind.workspace import create_application_folder

SLICE_BYTES = 2 << 20


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema,
) -> DataFrame:
    """Apply `func` with `mapInArrow`, shipping this package so that executors do not need it installed."""
    _ship_package(df.sparkSession.sparkContext)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Split each partition with `slice_text_batches` and apply `func` to every slice."""
    return map_batches(
        df, lambda batches: map(func, slice_text_batches(batches, slice_bytes)), schema
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices of whole rows whose total `text` size is at most `slice_bytes` plus one row's text."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        for start, stop in pairwise(run_offsets(end_offsets // slice_bytes)):
            yield batch.slice(start, stop - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by `key` so that no group spans batches. Yield each batch with its group offsets."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        offsets = run_offsets(rows[key].to_numpy())[:-1]
        if offsets[-1]:
            yield rows.slice(0, offsets[-1]), offsets
        pending = [rows.slice(offsets[-1])]
    for rows in pending:
        yield rows, np.array([0, len(rows)])


@cache
def _ship_package(context: SparkContext) -> None:
    spark = SparkSession.active()
    package = __name__.partition(".")[0]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, module in _iter_modules(resources.files(package), package):
            archive.writestr(name, module.read_bytes())
    fs, zip_path = storage.resolve_hadoop_path(
        spark, f"{create_application_folder(spark, 'package')}/{package}-tasks.zip"
    )
    with closing(fs.create(zip_path)) as stream:
        stream.write(zip_buffer.getvalue())
    context.addPyFile(fs.makeQualified(zip_path).toString())


def _iter_modules(folder: Traversable, path: str) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry
