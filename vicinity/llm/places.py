"""Sending small verdicts to the rows of a large table instead of shuffling the table to them.

A row's place is its file and its number in that file. Verdicts travel with the
place, are written sorted by it, and each task that reads the table again reads the
verdicts for its own stretch of rows beside it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from .scratch import Scratch, open_files


def with_places(table: DataFrame, scratch: Scratch) -> DataFrame:
    """The rows as struct ``row`` with ``file`` and ``at``; a table that isn't read from Parquet files is written first."""
    place = [F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at")]
    try:
        return table.select(F.struct(*[F.col(f"`{c}`") for c in table.columns]).alias("row"), *place)
    except AnalysisException:
        return with_places(scratch.keep(table, "placed"), scratch)


class _Notes:
    """The notes on one file's rows, read in order from a row on."""

    def __init__(self, folder: str, file: int, start: int):
        from pyarrow import dataset, fs

        store, path = open_files(f"{folder}/file={file}")
        self.left: Iterator[pa.RecordBatch] = iter(())
        if store.get_file_info(path).type == fs.FileType.Directory:
            found = dataset.dataset(path, filesystem=store, format="parquet")
            parts = sorted(found.get_fragments(), key=lambda f: f.path)
            self.left = (b for part in parts for b in part.to_batches(schema=found.schema, filter=dataset.field("at") >= start) if b.num_rows)
        self.held: pa.Table | None = None

    def upto(self, last: int) -> pa.Table | None:
        """The notes held for rows up to ``last``, and maybe some beyond; earlier ones are let go on the next call."""
        while self.held is None or not self.held.num_rows or self.held["at"][-1].as_py() < last:
            batch = next(self.left, None)
            if batch is None:
                break
            more = pa.Table.from_batches([batch])
            self.held = more if self.held is None else pa.concat_tables([self.held, more])
        return self.held

    def drop(self, last: int) -> None:
        if self.held is not None:
            self.held = self.held.slice(int(np.searchsorted(self.held["at"].to_numpy(), last, side="right")))


def join_notes(placed: DataFrame, notes: DataFrame, scratch: Scratch, name: str = "notes", every: bool = False) -> DataFrame:
    """The rows of ``placed`` that ``notes`` names, or ``every`` row, with the further columns of ``notes``.

    ``notes`` has ``file``, ``at`` and any other columns, at most one row for each
    place. Only the notes are shuffled.
    """
    folder = f"{scratch.path}/{name}"
    parts = int(notes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    further = [c for c in notes.columns if c not in ("file", "at")]
    ordered = notes.repartitionByRange(parts, "file", "at").sortWithinPartitions("file", "at")
    ordered.write.partitionBy("file").parquet(folder)

    kinds = [to_arrow_type(notes.schema[c].dataType) for c in further]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notes_of, current = None, None
        for batch in batches:
            files, rows = batch.column("file").to_numpy(), batch.column("at").to_numpy()
            new = (files[1:] != files[:-1]) | (rows[1:] < rows[:-1])
            cuts = [0, *(np.flatnonzero(new) + 1).tolist(), len(files)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                part, at = batch.slice(start, end - start), rows[start:end]
                if current is None or current[0] != files[start] or at[0] < current[1]:
                    notes_of = _Notes(folder, int(files[start]), int(at[0]))
                current = files[start], at[-1]
                held = notes_of.upto(int(at[-1]))
                noted = held["at"].to_numpy() if held is not None else np.zeros(0, np.int64)
                found = np.searchsorted(noted, at)
                has = noted[np.minimum(found, len(noted) - 1)] == at if len(noted) else np.zeros(len(at), bool)
                if every and not has.any():
                    yield pa.RecordBatch.from_arrays([part.column("row"), *[pa.nulls(len(at), k) for k in kinds]], ["row", *further])
                elif has.any():
                    kept = np.arange(len(at)) if every else np.flatnonzero(has)
                    chosen = held.take(pa.array(found[kept], mask=~has[kept]))
                    columns = [chosen[c].combine_chunks().cast(k) for c, k in zip(further, kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays([part.column("row").take(pa.array(kept)), *columns], ["row", *further])
                notes_of.drop(int(at[-1]))

    schema = StructType([placed.schema["row"], *[StructField(c, notes.schema[c].dataType) for c in further]])
    return placed.mapInArrow(look_up, schema)
