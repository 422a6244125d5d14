"""A Structured Streaming consumer of a version log with per-key state.

The log (one row per write: columns, ``seq``, ``deleted``) is read as a file
stream. Each micro-batch in ``foreachBatch``:

1. keeps the batch's *fresh* writes: one row per ``seq``, newer than anything
   already applied to its key (replayed and late writes change nothing), or, with
   ``keep_writes``, every write not read before, so that late ones count too;
2. merges them into the state (per key the highest-``seq`` write, deletes
   included) with one aggregation;
3. hands the batch to a handler, which writes its outputs under a folder
   named by the batch id;
4. writes the new images of the keys it touched as a delta named by the batch
   id, and every ``compact_every`` batches a full snapshot instead.

The state before a batch is the latest snapshot folded with the deltas
after it; images are ordered by ``seq``, so folding is a ``max`` per key and
a batch writes only what it changed.

Everything a batch writes is named by its id and overwritten on replay, and
the state a batch starts from is the latest one of a lower id, so a batch
that is run again after a failure gives the same result. Each consumer has
its own checkpoint, so several consumers read one log independently.

Only the latest batch can be run again. What neither it nor later batches need
is removed after each batch, as far as this consumer wrote it itself, so the
number of state folders stays level however long the stream runs. Kept writes
are laid out by a hash of their key, so a batch reads only the shares of the log
in which its own keys lie.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyarrow import fs as pafs
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from portalpub.operators.changes import emit_changes, live
from portalpub.sources.files import open_filesystem


@dataclass
class Batch:
    """What a handler gets for one micro-batch."""

    spark: SparkSession
    batch_id: int
    run_time: datetime
    fresh: DataFrame   # new writes: key, value columns, seq, deleted
    before: DataFrame  # key + ``image`` struct of the touched keys before the batch (NULL if unseen)
    after: DataFrame   # key + ``image`` struct of the touched keys after the batch
    out_dir: str       # folder for this batch's outputs
    state: DataFrame   # the whole state after the batch: key + ``image``
    scratch_dir: str   # folder for intermediate files of this batch (stored replies)

    earlier: DataFrame | None = None  # all writes to the touched keys in batches before, if the consumer keeps them
    carry_dir: str = ""  # folder of rows a batch hands to the next one (by batch id)

    def carried(self, schema: T.StructType | str) -> DataFrame:
        """Rows the latest earlier batch handed on with :meth:`carry` (none if it handed none)."""
        earlier = [b for b in committed_batches(self.carry_dir) if b < self.batch_id]
        if not earlier:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.carry_dir}/batch={earlier[-1]}")

    def carry(self, rows: DataFrame) -> None:
        """Hand rows (such as failed calls) to the next batch; written even when empty."""
        rows.write.mode("overwrite").parquet(f"{self.carry_dir}/batch={self.batch_id}")

    def changes(self, key: list[str], value_cols: list[str]) -> DataFrame:
        """Net change rows of the batch (as between two snapshots of the touched keys)."""
        pairs = self.before.join(self.after, on=key, how="full_outer").select(
            *key, live(F.col("b_image")).alias("old"), live(F.col("a_image")).alias("new")
        )
        return emit_changes(pairs, key, value_cols)


Handler = Callable[[Batch], None]

WRITE_SHARES = 32  # into which kept writes are dealt by key


def committed_batches(folder: str) -> list[int]:
    """Ids of batch folders (``batch=<id>``) that were written completely."""
    filesystem, path = open_filesystem(folder)
    info = filesystem.get_file_info(path)
    if info.type != pafs.FileType.Directory:
        return []
    ids = []
    for entry in filesystem.get_file_info(pafs.FileSelector(path)):
        if entry.type == pafs.FileType.Directory and entry.base_name.startswith("batch="):
            done = filesystem.get_file_info(f"{entry.path}/_SUCCESS")
            if done.type == pafs.FileType.File:
                ids.append(int(entry.base_name.split("=", 1)[1]))
    return sorted(ids)


def read_log_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a log folder, or over a single Parquet file of a folder."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    filesystem, local = open_filesystem(path)
    if filesystem.get_file_info(local).type == pafs.FileType.File:
        parent = path.rsplit("/", 1)[0]
        reader = reader.option("basePath", parent)
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


class VersionLogConsumer:
    """Consume a version log keyed by ``key`` and keep the latest write per key."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        schema: T.StructType,
        key: list[str],
        value_cols: list[str],
        base_dir: str,
        handler: Handler | None = None,
        max_files_per_trigger: int | None = None,
        clock: Callable[[], datetime] | None = None,
        compact_every: int = 16,
        keep_writes: bool = False,
    ):
        self.spark = spark
        self.source = source
        self.schema = schema
        self.key = key
        self.value_cols = value_cols
        self.base_dir = base_dir.rstrip("/")
        self.handler = handler
        self.max_files_per_trigger = max_files_per_trigger
        self.clock = clock or (lambda: datetime.now(timezone.utc))
        self.compact_every = compact_every
        self.keep_writes = keep_writes
        self.handled: list[int] = []
        self._made: set[str] = set()

    @property
    def checkpoint(self) -> str:
        return f"{self.base_dir}/checkpoint"

    @property
    def state_dir(self) -> str:
        return f"{self.base_dir}/state"

    @property
    def out_dir(self) -> str:
        return f"{self.base_dir}/out"

    def _image(self) -> F.Column:
        return F.struct(
            F.col("seq").alias("seq"), F.col("deleted").alias("deleted"), *[F.col(c).alias(c) for c in self.value_cols]
        )

    def _empty_state(self) -> DataFrame:
        image_type = T.StructType(
            [T.StructField("seq", T.LongType()), T.StructField("deleted", T.BooleanType())]
            + [self.schema[c] for c in self.value_cols]
        )
        fields = [self.schema[k] for k in self.key] + [T.StructField("image", image_type)]
        return self.spark.createDataFrame([], T.StructType(fields))

    @property
    def _full_dir(self) -> str:
        return f"{self.state_dir}/full"

    @property
    def _delta_dir(self) -> str:
        return f"{self.state_dir}/delta"

    def _layers(self, batch_id: int | None) -> tuple[int | None, list[int]]:
        """The latest snapshot before ``batch_id`` and the deltas written after it."""
        below = (lambda b: True) if batch_id is None else (lambda b: b < batch_id)
        fulls = [b for b in committed_batches(self._full_dir) if below(b)]
        base = fulls[-1] if fulls else None
        deltas = [b for b in committed_batches(self._delta_dir) if below(b) and (base is None or b > base)]
        return base, deltas

    def state_before(self, batch_id: int | None) -> DataFrame:
        """Per key the latest image written by batches before ``batch_id`` (all batches if None)."""
        base, deltas = self._layers(batch_id)
        paths = ([f"{self._full_dir}/batch={base}"] if base is not None else []) + [
            f"{self._delta_dir}/batch={d}" for d in deltas
        ]
        if not paths:
            return self._empty_state()
        layers = self.spark.read.parquet(*paths)
        if len(paths) == 1:
            return layers
        return layers.groupBy(*self.key).agg(F.max("image").alias("image"))

    def _share(self) -> F.Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(WRITE_SHARES)).cast("int")

    def writes_before(self, batch_id: int, shares: list[int] | None = None) -> DataFrame:
        """All different writes of the batches before ``batch_id``, or those whose keys lie in ``shares``."""
        done = [b for b in committed_batches(f"{self.base_dir}/writes") if b < batch_id]
        columns = [*self.key, *self.value_cols, "seq", "deleted"]
        if not done:
            return self.spark.createDataFrame([], T.StructType([self.schema[c] for c in columns]))
        kept = self.spark.read.option("basePath", f"{self.base_dir}/writes").parquet(*[f"{self.base_dir}/writes/batch={b}" for b in done])
        return (kept if shares is None else kept.where(F.col("key_share").isin(shares))).select(columns)

    def _remove_expired(self, batch_id: int) -> None:
        """Remove folders that this consumer wrote and that neither a repeat of ``batch_id`` nor a later batch reads."""
        base, deltas = self._layers(batch_id)
        carried = [b for b in committed_batches(f"{self.base_dir}/carry") if b < batch_id]
        needed = {f"{self._full_dir}/batch={base}", *(f"{self._delta_dir}/batch={d}" for d in deltas)}
        needed |= {f"{self.base_dir}/carry/batch={b}" for b in carried[-1:]}
        for path in [p for p in self._made if p not in needed and not p.endswith(f"/batch={batch_id}")]:
            filesystem, inner = open_filesystem(path)
            if filesystem.get_file_info(inner).type == pafs.FileType.Directory:
                filesystem.delete_dir(inner)
            self._made.discard(path)

    def latest_state(self) -> DataFrame:
        return self.state_before(None)

    def live_rows(self) -> DataFrame:
        """Present rows of the latest state: key, value columns and seq."""
        st = self.latest_state().where(~F.col("image.deleted"))
        return st.select(*self.key, *[F.col("image")[c].alias(c) for c in self.value_cols], F.col("image.seq").alias("seq"))

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.spark
        prev, earlier = self.state_before(batch_id), None
        writes = batch_df.select(*self.key, *self.value_cols, "seq", "deleted").dropDuplicates(["seq"])
        if self.keep_writes:
            # A late write counts like any other; only what was read before is left out.
            shares = [r[0] for r in writes.select(self._share()).distinct().collect()]
            earlier = self.writes_before(batch_id, shares)
            fresh = writes.join(earlier.select("seq"), on="seq", how="left_anti").select(writes.columns)
        else:
            applied = prev.select(*self.key, F.col("image.seq").alias("_applied"))
            fresh = (
                writes.join(applied, on=self.key, how="left")
                .where(F.col("_applied").isNull() | (F.col("seq") > F.col("_applied")))
                .drop("_applied")
            )
        # Kept for the batch's several uses; the source files are immutable, so
        # a lost executor's share is recomputed from them.
        fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if not fresh.isEmpty():
                self._apply(fresh, prev, earlier, batch_id)
        finally:
            fresh.unpersist()

    def _apply(self, fresh: DataFrame, prev: DataFrame, earlier: DataFrame | None, batch_id: int) -> None:
        spark = self.spark
        touched = fresh.groupBy(*self.key).agg(F.max(self._image()).alias("_new"))
        before = prev.join(touched.select(*self.key), on=self.key, how="inner")
        merged = (
            before.join(touched, on=self.key, how="right")
            .select(*self.key, F.greatest(F.col("image"), F.col("_new")).alias("image"))
        )
        new_state = prev.join(touched.select(*self.key), on=self.key, how="left_anti").unionByName(merged)
        if self.handler is not None:
            self.handler(
                Batch(
                    spark=spark,
                    batch_id=batch_id,
                    run_time=self.clock(),
                    fresh=fresh,
                    before=before.withColumnRenamed("image", "b_image"),
                    after=merged.withColumnRenamed("image", "a_image"),
                    out_dir=f"{self.out_dir}/batch={batch_id}",
                    state=new_state,
                    scratch_dir=f"{self.base_dir}/scratch/batch={batch_id}",
                    carry_dir=f"{self.base_dir}/carry",
                    earlier=None if earlier is None else earlier.join(touched.select(*self.key), on=self.key, how="left_semi"),
                )
            )
            self._made |= {f"{self.base_dir}/{kind}/batch={batch_id}" for kind in ("scratch", "carry")}
        if self.keep_writes:
            # The second key spreads a hot key's writes over a few tasks.
            dealt = fresh.withColumn("key_share", self._share()).repartition("key_share", F.pmod("seq", F.lit(4)))
            dealt.write.mode("overwrite").partitionBy("key_share").parquet(f"{self.base_dir}/writes/batch={batch_id}")
        base, deltas = self._layers(batch_id)
        whole = base is None or len(deltas) + 1 >= self.compact_every
        path = f"{self._full_dir if whole else self._delta_dir}/batch={batch_id}"
        (new_state if whole else merged).write.mode("overwrite").parquet(path)
        self._made.add(path)
        self._remove_expired(batch_id)
        self.handled.append(batch_id)

    def start(self, available_now: bool = True, processing_time: str = "1 minute") -> StreamingQuery:
        stream = read_log_stream(self.spark, self.source, self.schema, self.max_files_per_trigger)
        writer = stream.writeStream.foreachBatch(self._process).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
        return writer.start()

    def run_available(self) -> None:
        """Process everything available now, then stop."""
        query = self.start(available_now=True)
        query.awaitTermination()

    def outputs(self, schema: T.StructType | str) -> DataFrame:
        """All batch outputs written by the handler, read back."""
        done = committed_batches(self.out_dir)
        if not done:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.out_dir}/batch={b}" for b in done])
