"""CSV extracts of many tables at once, from one DataFrame that holds the rows of all of them.

Rows are dealt by table, and tasks write each table's file as its rows pass by. A large
table is spread over several parts, which are then joined into its file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portalpub.schemas import CONTENT_COLUMNS, KEY, MAX_EXTRACT_BYTES
from portalpub.sources.csv_export import TOO_LARGE, WRITE_OPTIONS, csv_ready, join_files, remove_folder
from portalpub.sources.files import is_complete, open_filesystem, qualified

ROWS_PER_PART = 1_000_000
WRITE_FAILED = "write failed"


def table_contents(rows: DataFrame) -> DataFrame:
    """The present rows of many tables kept in one, each with the key of its table and that table's own columns."""
    return rows.where(~F.col("deleted")).select(*KEY, *CONTENT_COLUMNS)


OUTCOME = ", ".join(f"{k} string" for k in KEY) + ", parts int, path string, rows bigint, bytes bigint, error string"


def _by_table(batch: pd.DataFrame) -> Iterable[tuple[tuple, list[str]]]:
    """Each table's part and its lines, in the order of the rows; a table without rows has a NULL line."""
    rows = zip(zip(*(batch[c].tolist() for c in [*KEY, "parts", "part"])), batch["line"].tolist())
    for table, found in groupby(rows, key=lambda row: row[0]):
        yield table, [line for _, line in found if isinstance(line, str)]


def _outcomes(done: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(done, columns=[*KEY, "parts", "path", "rows", "bytes", "error"])
    return out.astype({"rows": "Int64", "bytes": "Int64"})


def _path(root: str, key: tuple) -> str:
    return "/".join([root, *key]) + ".csv"


class _File:
    """A table's file, or one part of it, while its lines come in. It takes its place only when it is complete.

    ``folders`` holds the folders that this task has made already.
    """

    def __init__(self, table: tuple, root: str, staging: str, max_bytes: int, folders: set[str]):
        self.table, self.max_bytes, self.folders = table, max_bytes, folders
        *key, self.parts, part = table
        self.path = _path(root, key) if self.parts == 1 else f"{_path(staging, key)}/{part:06d}"
        self.filesystem, self.inner = open_filesystem(self.path)
        self.temporary = f"{self.inner}.tmp-{uuid.uuid4().hex}"
        self.rows, self.bytes, self.out, self.error = 0, 0, None, None
        self._try(self._open)

    def _open(self) -> None:
        folder = self.inner.rsplit("/", 1)[0]
        if folder not in self.folders:
            self.filesystem.create_dir(folder, recursive=True)
            self.folders.add(folder)
        self.out = self.filesystem.open_output_stream(self.temporary)

    def _try(self, step, *args) -> None:
        # One file that can't be written doesn't keep the others back.
        if self.error is None:
            try:
                step(*args)
            except OSError:
                self.error = WRITE_FAILED

    def add(self, lines: list[str]) -> None:
        text = "".join(f"{line}\n" for line in lines).encode("utf-8")
        self.rows, self.bytes = self.rows + len(lines), self.bytes + len(text)
        if self.bytes > self.max_bytes:
            self.error = self.error or TOO_LARGE
        self._try(lambda: self.out.write(text))

    def _place(self) -> None:
        self.out.close()
        self.filesystem.move(self.temporary, self.inner)

    def finish(self) -> tuple:
        """The row of the manifest."""
        self._try(self._place)
        if self.error is None:
            return (*self.table[:4], self.path, self.rows, self.bytes, None)
        if self.out is not None:
            try:
                self.out.close()
                self.filesystem.delete_file(self.temporary)
            except OSError:  # the storage that failed may keep the unfinished file
                pass
        return (*self.table[:4], None, None, None, self.error)


def export_contents(
    spark: SparkSession,
    keys: DataFrame,
    contents: DataFrame,
    extract_root: str,
    run_dir: str,
    max_bytes: int = MAX_EXTRACT_BYTES,
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Write ``<extract_root>/<database>/<schema>/<table>.csv`` for each distinct table key of ``keys``.

    ``contents`` holds the key columns, by which rows find their table, and the columns to
    write. A table without rows gives an empty file. Keys must be safe as paths. Returns one row
    per key: ``path``, ``rows``, ``bytes`` and ``error``; with an error (``too large``,
    ``write failed``) the others are NULL and the earlier file stays. If a run in ``run_dir`` has
    written all files already, its rows are returned and nothing is written.
    """
    if is_complete(qualified(spark, f"{run_dir}/manifest")):
        return spark.read.parquet(f"{run_dir}/manifest")
    root, staging = qualified(spark, extract_root), qualified(spark, f"{run_dir}/parts-{uuid.uuid4().hex}")
    columns = [c for c in contents.columns if c not in KEY]
    line = F.to_csv(F.struct(*columns), {k: v for k, v in WRITE_OPTIONS.items() if k != "lineSep"})
    lines = csv_ready(contents).select(*KEY, line.alias("line"), F.xxhash64(*columns).alias("_hash"))
    parts = F.greatest(F.ceil(F.col("rows") / F.lit(rows_per_part)), F.lit(1)).cast("int")
    sizes = contents.groupBy(*KEY).agg(F.count(F.lit(1)).alias("rows")).select(*KEY, parts.alias("parts"))
    targets = keys.select(*KEY).dropna().distinct().join(sizes, KEY, "left").select(*KEY, F.coalesce("parts", F.lit(1)).alias("parts"))
    # Making files takes the time, not their bytes. A number of its own keeps Spark from putting many small files into one task.
    tasks = max(2 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = targets.join(lines, KEY, "left").select(
        *KEY, "parts", F.coalesce(F.pmod("_hash", "parts"), F.lit(0)).cast("int").alias("part"), "line"
    ).repartition(tasks, *KEY, "part").sortWithinPartitions(*KEY, "part")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file, folders = None, set()
        for batch in batches:
            done = []
            for table, found in _by_table(batch):
                if file is None or file.table != table:
                    if file is not None:
                        done.append(file.finish())
                    file = _File(table, root, staging, max_bytes, folders)
                file.add(found)
            yield _outcomes(done)
        if file is not None:
            yield _outcomes([file.finish()])

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = []
            for row in batch.itertuples(index=False):
                path, size, error = _path(root, row[:3]), None, row.error
                if error is None and row.bytes > max_bytes:
                    error = TOO_LARGE
                if error is None:
                    try:
                        size = join_files([open_filesystem(part)[1] for part in row.paths], path)
                    except OSError:
                        error = WRITE_FAILED
                done.append((*row[:3], 0, None if error else path, None if error else row.rows, size, error))
            yield _outcomes(done)

    dealt.mapInPandas(write, OUTCOME).write.mode("overwrite").parquet(f"{run_dir}/written")
    written = spark.read.parquet(f"{run_dir}/written")
    spread = written.where("parts > 1").groupBy(*KEY).agg(
        F.sort_array(F.collect_list("path")).alias("paths"), F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes"), F.min("error").alias("error")
    )
    whole = written.where("parts = 1").unionByName(spread.mapInPandas(join, OUTCOME))
    whole.drop("parts").write.mode("overwrite").parquet(f"{run_dir}/manifest")
    remove_folder(staging)
    return spark.read.parquet(f"{run_dir}/manifest")
