"""CSV extracts of whole tables.

Format: no header, comma separator, ``"`` quotes with an embedded quote
doubled, no trimming, NULL as an unquoted ``\\N`` and empty text as ``""``,
timestamps as ``yyyy-MM-dd HH:mm:ss.ffffff`` in UTC, nested values as JSON
text, UTF-8. Reading a file back with :func:`read_csv_extract` gives the
table's values, except that a text equal to ``\\N`` reads back as NULL.

A single-file extract is written as parallel part files first; their total
size is checked against the cap, and only then the parts are joined into the
target, replacing it atomically: on POSIX storage each part is copied by its
own task into its place in one preallocated file, elsewhere one executor
task streams them in order. The earlier file is kept when the cap is
exceeded.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portalpub.schemas import MAX_EXTRACT_BYTES
from portalpub.sources.files import open_filesystem, qualified

NULL_MARKER = "\\N"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

WRITE_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timeZone": "UTC",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "compression": "none",
}

# Reading takes the same options, except that an empty field reads as empty text
# (``emptyValue`` names what an empty value turns into on each side).
READ_OPTIONS = {
    **{k: v for k, v in WRITE_OPTIONS.items() if k not in ("compression", "lineSep", "emptyValue")},
    "emptyValue": "",
    "multiLine": "true",
    "mode": "FAILFAST",
}

MANIFEST_SCHEMA = "path string, rows bigint, bytes bigint, error string"
TOO_LARGE = "too large"

# An extract is read in ranges of about this size.
RANGE_BYTES = 32 << 20
_RECORD = re.compile(rb'((?:[^"\n]++|"[^"]*+")*+)\n')

# About how many hard links one file gets. File systems bound them (ext4: 65,000); further names are symbolic links.
NAMES_PER_FILE = 30_000

_NESTED = (T.ArrayType, T.MapType, T.StructType, T.VariantType)


def csv_ready(df: DataFrame) -> DataFrame:
    """Nested columns become JSON text; the CSV writer rejects them as they are."""
    return df.select(
        *[F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, _NESTED) else F.col(f.name) for f in df.schema.fields]
    )


def extract_schema(schema: T.StructType) -> T.StructType:
    """The schema an extract reads back with: nested columns as JSON text."""
    return T.StructType(
        [T.StructField(f.name, T.StringType(), True) if isinstance(f.dataType, _NESTED) else f for f in schema.fields]
    )


def read_csv_extract(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an extract (a file or a folder of parts) back with the table's schema.

    Quoted texts may hold line breaks, so Spark gives such a file to one task. A file of more than
    ``RANGE_BYTES`` is cut between records first, and each task reads a range of it.
    """
    filesystem, inner = open_filesystem(qualified(spark, path))
    size = filesystem.get_file_info(inner).size or 0
    if size <= RANGE_BYTES:
        return spark.read.schema(extract_schema(schema)).options(**READ_OPTIONS).csv(path)
    spans = spark.createDataFrame(_record_spans(spark, path, size), "start bigint, stop bigint")
    location = qualified(spark, path)

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for start, stop in zip(pdf["start"], pdf["stop"]):
                found = _RECORD.finditer(_read_range(location, start, stop))
                while lines := [record[1].decode("utf-8") for record in islice(found, 10_000)]:
                    yield pd.DataFrame({"record": lines})

    names = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in extract_schema(schema).fields)
    records = spans.repartition(spans.count(), "start").mapInPandas(split, "record string")
    return records.select(F.from_csv("record", names, {**READ_OPTIONS, "lineSep": "\n"}).alias("row")).select("row.*")


def _read_range(path: str, start: int, stop: int) -> bytes:
    filesystem, inner = open_filesystem(path)
    with filesystem.open_input_file(inner) as stream:
        stream.seek(start)
        return stream.read(stop - start)


def _after_record(data: bytes, quoted: bool) -> int | None:
    """Where in ``data`` the first record ends, given whether ``data`` starts within quotes."""
    at = 0
    while True:
        if quoted:
            at = data.find(b'"', at) + 1
            if at == 0:
                return None
        quote = data.find(b'"', at)
        line = data.find(b"\n", at, quote if quote >= 0 else len(data))
        if line >= 0:
            return line + 1
        if quote < 0:
            return None
        at, quoted = quote + 1, True


def _record_spans(spark: SparkSession, path: str, size: int) -> list[tuple[int, int]]:
    """Ranges of about ``RANGE_BYTES`` that hold whole records and together the whole file."""
    location, length = qualified(spark, path), RANGE_BYTES

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = []
            for at in pdf["id"]:
                data = _read_range(location, at, min(at + length, size))
                ends = [_after_record(data, quoted) for quoted in (False, True)]
                found.append((at, data.count(b'"'), *[None if end is None else at + end for end in ends]))
            yield pd.DataFrame(found, columns=["at", "quotes", "plain", "quoted"]).astype({"plain": "Int64", "quoted": "Int64"})

    ranges = spark.range(0, size, length, -(-size // length)).mapInPandas(look, "at bigint, quotes bigint, plain bigint, quoted bigint")
    starts, quotes = [0], 0
    for row in sorted(ranges.collect()):
        # An odd number of quotes before a range means that it starts within a text.
        start = row["quoted"] if quotes % 2 else row["plain"]
        if row["at"] > 0 and start is not None and start < size:
            starts.append(start)
        quotes += row["quotes"]
    return list(zip(starts, [*starts[1:], size]))


def list_parts(path: str) -> list[tuple[str, int]]:
    """Part files of a Spark CSV output folder with their sizes, in part order."""
    filesystem, folder = open_filesystem(path)
    infos = filesystem.get_file_info(pafs.FileSelector(folder))
    parts = [(i.path, i.size) for i in infos if i.type == pafs.FileType.File and i.base_name.startswith("part-")]
    return sorted(parts)


def join_files(sources: list[str], target: str, chunk: int = 1 << 22, prefix: bytes = b"") -> int:
    """Concatenate ``prefix`` and files into ``target`` (via a temporary name, then a
    rename); returns its size."""
    filesystem, target_path = open_filesystem(target)
    parent = target_path.rsplit("/", 1)[0]
    filesystem.create_dir(parent, recursive=True)
    temporary = f"{target_path}.tmp-{uuid.uuid4().hex}"
    written = len(prefix)
    with filesystem.open_output_stream(temporary) as out:
        if prefix:
            out.write(prefix)
        for src in sources:
            with filesystem.open_input_stream(src) as stream:
                while True:
                    block = stream.read(chunk)
                    if not block:
                        break
                    out.write(block)
                    written += len(block)
    filesystem.move(temporary, target_path)
    return written


def remove_folder(path: str) -> None:
    """Remove a staging folder created in the same run (never a caller's path)."""
    filesystem, folder = open_filesystem(path)
    if filesystem.get_file_info(folder).type == pafs.FileType.Directory:
        filesystem.delete_dir(folder)


def _run_on_executor(spark: SparkSession, jobs: pd.DataFrame, fn, schema: str) -> DataFrame:
    """Run ``fn`` over rows of a small task list on executors, one task per row."""
    n = max(len(jobs), 1)
    tasks = spark.createDataFrame(jobs).repartition(n)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                yield fn(pdf)

    return tasks.mapInPandas(run, schema)


def write_parts(df: DataFrame, folder: str) -> int:
    """Write ``df`` as headerless CSV part files, in parallel; returns the rows written, counted on the way."""
    written = Observation()
    counted = csv_ready(df).observe(written, F.count(F.lit(1)).alias("rows"))
    counted.write.mode("overwrite").options(**WRITE_OPTIONS).csv(folder)
    return written.get["rows"]


def header_line(columns: list[str]) -> bytes:
    """The CSV line of column names, quoted like values when they need it."""

    def quote(name: str) -> str:
        if any(ch in name for ch in ',"\n\r') or name != name.strip():
            return '"' + name.replace('"', '""') + '"'
        return name

    return (",".join(quote(c) for c in columns) + "\n").encode("utf-8")


def _join_by_offsets(spark: SparkSession, parts: list[tuple[str, int]], target: str, prefix: bytes) -> int:
    """Join parts on POSIX storage by writing each part at its offset of one
    preallocated file, one task per part; returns the file size.

    The driver only creates, sizes and renames the file (metadata); every byte
    is copied by the tasks, and a retried task rewrites the same bytes.
    """
    _, dst = open_filesystem(target)
    os.makedirs(dst.rsplit("/", 1)[0] or "/", exist_ok=True)
    temporary = f"{dst}.tmp-{uuid.uuid4().hex}"
    total = len(prefix) + sum(size for _, size in parts)
    with open(temporary, "wb") as handle:
        handle.write(prefix)
        handle.truncate(total)
    offsets, at = [], len(prefix)
    for path, size in parts:
        offsets.append((path, at))
        at += size

    def place(pdf: pd.DataFrame) -> pd.DataFrame:
        written = []
        fd = os.open(temporary, os.O_WRONLY)
        try:
            for source, offset in zip(pdf["source"], pdf["offset"]):
                done = 0
                with open(source, "rb") as stream:
                    while block := stream.read(1 << 22):
                        os.pwrite(fd, block, int(offset) + done)
                        done += len(block)
                written.append(done)
        finally:
            os.close(fd)
        return pd.DataFrame({"bytes": written})

    tasks = pd.DataFrame({"source": [p for p, _ in offsets], "offset": [o for _, o in offsets]})
    _run_on_executor(spark, tasks, place, "bytes bigint").collect()
    os.replace(temporary, dst)
    return total


def join_parts(
    spark: SparkSession,
    folder: str,
    target: str,
    rows: int | None,
    max_bytes: int = MAX_EXTRACT_BYTES,
    prefix: bytes = b"",
) -> DataFrame:
    """Join the part files of ``folder`` into one file at ``target``, after checking
    their total size against ``max_bytes``; returns the manifest row (path, rows,
    bytes, error). Over the cap nothing is written and the error is ``too large``.

    On POSIX storage the parts are copied in parallel into their places in the
    file; elsewhere one task streams them in order.
    """
    parts = list_parts(folder)
    total = len(prefix) + sum(size for _, size in parts)
    if total > max_bytes:
        return spark.createDataFrame([(target, None, None, TOO_LARGE)], MANIFEST_SCHEMA)
    filesystem, _ = open_filesystem(target)
    if isinstance(filesystem, pafs.LocalFileSystem) and len(parts) > 1:
        size = _join_by_offsets(spark, parts, target, prefix)
        return spark.createDataFrame([(target, rows, size, None)], MANIFEST_SCHEMA)
    sources = [p for p, _ in parts]

    def join(pdf: pd.DataFrame) -> pd.DataFrame:
        size = join_files(sources, str(pdf["target"].iloc[0]), prefix=prefix)
        return pd.DataFrame({"path": [str(pdf["target"].iloc[0])], "bytes": [size]})

    joined = _run_on_executor(spark, pd.DataFrame({"target": [target]}), join, "path string, bytes bigint").collect()
    return spark.createDataFrame([(target, rows, joined[0]["bytes"], None)], MANIFEST_SCHEMA)


def export_csv(
    spark: SparkSession,
    df: DataFrame,
    target: str,
    max_bytes: int = MAX_EXTRACT_BYTES,
    staging: str | None = None,
    header: bool = False,
) -> DataFrame:
    """Export ``df`` as one CSV file at ``target``; returns a one-row manifest
    (path, rows, bytes, error). Over ``max_bytes`` nothing is replaced and the
    error is ``too large``. With ``header`` the file starts with one line of
    column names."""
    made_staging = staging is None
    staging = staging or f"{target}.parts-{uuid.uuid4().hex}"
    try:
        rows = write_parts(df, staging)
        prefix = header_line(df.columns) if header else b""
        if len(prefix) + sum(size for _, size in list_parts(staging)) > max_bytes:
            return spark.createDataFrame([(target, None, None, TOO_LARGE)], MANIFEST_SCHEMA)
        return join_parts(spark, staging, target, rows, max_bytes, prefix)
    finally:
        if made_staging:
            remove_folder(staging)


def export_csv_parts(spark: SparkSession, df: DataFrame, folder: str, max_bytes: int = MAX_EXTRACT_BYTES) -> DataFrame:
    """Export ``df`` as headerless part files in ``folder``; one manifest row per part
    (path, rows, bytes). The parts concatenate into a valid single CSV; their
    total size is reported against ``max_bytes`` by :func:`fits_one_file`."""
    write_parts(df, folder)
    sizes = spark.createDataFrame(
        [(p, s) for p, s in list_parts(folder)] or [("", 0)], "part string, bytes bigint"
    ).where(F.col("part") != "")
    # Spark reports encoded paths; part names are plain and differ within a folder.
    name = F.substring_index(F.input_file_name(), "/", -1)
    counts = read_csv_extract(spark, folder, df.schema).select(name.alias("_name")).groupBy("_name").agg(
        F.count(F.lit(1)).alias("rows")
    )
    manifest = sizes.withColumn("_name", F.substring_index("part", "/", -1)).join(counts, on="_name", how="left")
    return manifest.select(F.col("part").alias("path"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "bytes")


def fits_one_file(manifest: DataFrame, max_bytes: int = MAX_EXTRACT_BYTES) -> bool:
    """Whether the parts of a manifest together stay within the single-file cap."""
    total = manifest.agg(F.sum("bytes")).first()[0] or 0
    return total <= max_bytes


def place_file(source: str, target: str, symbolic: bool = False) -> int:
    """Put the bytes of ``source`` at ``target`` without streaming them; returns the size.

    An extract is never edited in place (a new export is renamed over it), so
    on a local or shared POSIX file system a hard link, or a ``symbolic`` one, stands in for
    a copy; elsewhere the file system's own copy is used (server-side on object stores).
    """
    filesystem, src = open_filesystem(source)
    _, dst = open_filesystem(target)
    filesystem.create_dir(dst.rsplit("/", 1)[0], recursive=True)
    temporary = f"{dst}.tmp-{uuid.uuid4().hex}"
    linked = False
    if isinstance(filesystem, pafs.LocalFileSystem):
        try:
            if symbolic:
                # Relative, so that a run's folder can be moved as a whole.
                os.symlink(os.path.relpath(os.path.realpath(src), os.path.realpath(os.path.dirname(dst))), temporary)
            else:
                os.link(src, temporary)
            linked = True
        except OSError:
            linked = False
    if not linked:
        filesystem.copy_file(src, temporary)
    filesystem.move(temporary, dst)
    return filesystem.get_file_info(dst).size


def copy_files(copies: DataFrame, partitions: int) -> DataFrame:
    """Place ``source`` at ``target`` for each row of ``copies``, in parallel on
    executors; returns ``copies`` plus the ``bytes`` of each target.

    A source with very many targets gets about ``NAMES_PER_FILE`` hard links, and symbolic links at the others."""
    columns, schema = copies.columns, T.StructType(copies.schema.fields + [T.StructField("bytes", T.LongType(), True)])
    shares = copies.groupBy("source").agg((F.floor(F.count(F.lit(1)) / NAMES_PER_FILE) + 1).alias("_shares"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = pdf[columns].copy()
            out["bytes"] = [place_file(s, t, symbolic) for s, t, symbolic in zip(pdf["source"], pdf["target"], pdf["_symbolic"])]
            yield out

    dealt = copies.join(shares, "source").select(*columns, (F.pmod(F.hash("target"), "_shares") > 0).alias("_symbolic"))
    return dealt.repartition(partitions).mapInPandas(place, schema)
