"""Change rows from snapshots and version logs.

A *version log* holds one row per write: the table's columns plus ``seq``
(write order) and ``deleted`` (the row was removed; values are the removed
image). Replayed writes are exact copies with the same ``seq``.

A *change row* is a row image plus ``_action`` (``INSERT`` or ``DELETE``) and
``_is_update``:

* new key                 -> ``(INSERT, false)`` with the new values
* removed key             -> ``(DELETE, false)`` with the old values
* changed key             -> ``(DELETE, true)`` old and ``(INSERT, true)`` new
* unchanged, or added and removed again, or changed and changed back -> nothing

Every "latest row per key" here is a ``max`` over a struct led by ``seq``. It
is an ordinary aggregate, so Spark combines it map-side and a key holding a
large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portalpub.schemas import ACTION, IS_UPDATE

# Writes are grouped into chunks of this many consecutive ``seq`` values when a
# per-key scan in ``seq`` order is needed, so no window group exceeds it.
DEFAULT_SEQ_CHUNK = 1 << 20


def _image(cols: list[str], seq: str = "seq", deleted: str | None = "deleted") -> Column:
    fields = [F.col(seq).alias("seq")]
    if deleted:
        fields.append(F.col(deleted).alias("deleted"))
    fields += [F.col(c).alias(c) for c in cols]
    return F.struct(*fields)


def versions_at(
    log: DataFrame,
    key: list[str],
    value_cols: list[str],
    cut: datetime | None = None,
    time_col: str = "written_at",
) -> DataFrame:
    """Latest write per key: column ``new`` over all writes and, with a ``cut``,
    column ``old`` over writes with ``time_col < cut`` (NULL when none).

    Both are structs ``(seq, deleted, *value_cols)``; one aggregation computes both.
    """
    image = _image(value_cols)
    aggs = [F.max(image).alias("new")]
    if cut is not None:
        aggs.append(F.max(F.when(F.col(time_col) < F.lit(cut).cast("timestamp"), image)).alias("old"))
    return log.groupBy(*key).agg(*aggs)


def live(image: Column) -> Column:
    """The image if the key is present (not deleted), else NULL."""
    return F.when(image.isNotNull() & ~image["deleted"], image)


def current_state(log: DataFrame, key: list[str], value_cols: list[str], with_seq: bool = True) -> DataFrame:
    """Present rows: per key the highest-``seq`` write, dropped if it is a delete."""
    latest = versions_at(log, key, value_cols).where(~F.col("new.deleted"))
    cols = [F.col(k) for k in key] + [F.col("new")[c].alias(c) for c in value_cols]
    if with_seq:
        cols.append(F.col("new.seq").alias("seq"))
    return latest.select(*cols)


def state_at(log: DataFrame, key: list[str], value_cols: list[str], cut: datetime, time_col: str = "written_at") -> DataFrame:
    """Present rows as of ``cut``: the highest-``seq`` write with ``time_col < cut``."""
    image = _image(value_cols)
    latest = (
        log.where(F.col(time_col) < F.lit(cut).cast("timestamp"))
        .groupBy(*key)
        .agg(F.max(image).alias("new"))
        .where(~F.col("new.deleted"))
    )
    return latest.select(*key, *[F.col("new")[c].alias(c) for c in value_cols], F.col("new.seq").alias("seq"))


def emit_changes(pairs: DataFrame, key: list[str], value_cols: list[str], old: str = "old", new: str = "new") -> DataFrame:
    """Change rows from one row per key holding ``old`` and ``new`` images (NULL = absent)."""
    o, n = F.col(old), F.col(new)
    same = F.struct(*[o[c].alias(c) for c in value_cols]).eqNullSafe(F.struct(*[n[c].alias(c) for c in value_cols]))

    def row(img: Column, action: str, is_update: bool) -> Column:
        return F.struct(
            *[F.col(k).alias(k) for k in key],
            *[img[c].alias(c) for c in value_cols],
            F.lit(action).alias(ACTION),
            F.lit(is_update).alias(IS_UPDATE),
        )

    rows = (
        F.when(o.isNull() & n.isNotNull(), F.array(row(n, "INSERT", False)))
        .when(o.isNotNull() & n.isNull(), F.array(row(o, "DELETE", False)))
        .when(o.isNotNull() & n.isNotNull() & ~same, F.array(row(o, "DELETE", True), row(n, "INSERT", True)))
    )
    return pairs.where(rows.isNotNull()).select(F.inline(rows))


def snapshot_changes(
    snapshots: DataFrame,
    key: list[str],
    value_cols: list[str],
    id_col: str = "snapshot_id",
    old_id: int = 1,
    new_id: int = 2,
) -> DataFrame:
    """Change rows between two snapshots stored in one table.

    Exact repeats count once. A key listed with two different rows in either
    snapshot is ambiguous and left out: per key and snapshot the smallest and
    largest row image are kept, and they differ exactly when the key has more
    than one distinct row. This needs one aggregation with constant state.
    """
    image = F.struct(*[F.col(c).alias(c) for c in value_cols])
    sid = F.col(id_col)
    g = snapshots.groupBy(*key).agg(
        F.min(F.when(sid == old_id, image)).alias("old_lo"),
        F.max(F.when(sid == old_id, image)).alias("old_hi"),
        F.min(F.when(sid == new_id, image)).alias("new_lo"),
        F.max(F.when(sid == new_id, image)).alias("new_hi"),
    )
    clean = g.where(F.col("old_lo").eqNullSafe(F.col("old_hi")) & F.col("new_lo").eqNullSafe(F.col("new_hi")))
    return emit_changes(clean.select(*key, F.col("old_lo").alias("old"), F.col("new_lo").alias("new")), key, value_cols)


def net_changes(log: DataFrame, key: list[str], value_cols: list[str], cut: datetime, time_col: str = "written_at") -> DataFrame:
    """One net change per key between the state at ``cut`` and the latest state.

    Equals :func:`snapshot_changes` of those two states.
    """
    pairs = versions_at(log, key, value_cols, cut, time_col).select(
        *key, live(F.col("old")).alias("old"), live(F.col("new")).alias("new")
    )
    return emit_changes(pairs, key, value_cols)


def changes_inserted(changes: DataFrame) -> DataFrame:
    """New rows only: inserted, neither an update nor a delete."""
    return changes.where(~F.col(IS_UPDATE) & (F.col(ACTION) != "DELETE"))


def changes_updated(changes: DataFrame) -> DataFrame:
    """The new image of every updated row."""
    return changes.where(F.col(IS_UPDATE) & (F.col(ACTION) == "INSERT"))


def changes_upserted(changes: DataFrame) -> DataFrame:
    """New rows and new images of updated rows."""
    return changes.where(F.col(ACTION) == "INSERT")


def dedup_writes(log: DataFrame, seq: str = "seq") -> DataFrame:
    """One row per write: replays share ``seq`` and are exact copies."""
    return log.dropDuplicates([seq])


def with_previous_write(
    writes: DataFrame,
    key: list[str],
    cols: list[str],
    seq: str = "seq",
    chunk: int = DEFAULT_SEQ_CHUNK,
) -> DataFrame:
    """Add ``prev``: a struct ``(seq, *cols)`` of the key's previous write by ``seq``, NULL for the first.

    ``writes`` must hold one row per ``seq``. A plain window over the key
    would put every write of a hot key in one task, so writes are cut into
    ``seq`` chunks: the lag is taken inside each (key, chunk), and the first
    write of a chunk takes the last write of the key's nearest earlier chunk.
    """
    bucket = F.floor(F.col(seq) / F.lit(chunk))
    image = F.struct(F.col(seq).alias("seq"), *[F.col(c).alias(c) for c in cols])
    staged = writes.withColumn("_chunk", bucket)
    in_chunk = Window.partitionBy(*key, "_chunk").orderBy(seq)
    staged = staged.withColumn("_prev_in_chunk", F.lag(image).over(in_chunk))
    chunk_last = staged.groupBy(*key, "_chunk").agg(F.max(image).alias("_last"))
    across = Window.partitionBy(*key).orderBy("_chunk")
    carry = chunk_last.select(*key, "_chunk", F.lag("_last").over(across).alias("_carry"))
    joined = staged.join(carry, on=[*key, "_chunk"], how="left")
    return joined.withColumn("prev", F.coalesce(F.col("_prev_in_chunk"), F.col("_carry"))).drop(
        "_chunk", "_prev_in_chunk", "_carry"
    )


def with_running_max_before(
    writes: DataFrame,
    key: list[str],
    value: str,
    out: str,
    seq: str = "seq",
    chunk: int = DEFAULT_SEQ_CHUNK,
) -> DataFrame:
    """Add ``out`` = the greatest ``value`` among the key's writes with a lower ``seq``.

    Chunked like :func:`with_previous_write` so a hot key is spread over tasks.
    """
    staged = writes.withColumn("_chunk", F.floor(F.col(seq) / F.lit(chunk)))
    before = Window.partitionBy(*key, "_chunk").orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    staged = staged.withColumn("_max_in_chunk", F.max(value).over(before))
    chunk_max = staged.groupBy(*key, "_chunk").agg(F.max(value).alias("_chunk_max"))
    earlier = Window.partitionBy(*key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_max.select(*key, "_chunk", F.max("_chunk_max").over(earlier).alias("_carry"))
    joined = staged.join(carry, on=[*key, "_chunk"], how="left")
    return joined.withColumn(out, F.greatest(F.col("_max_in_chunk"), F.col("_carry"))).drop(
        "_chunk", "_max_in_chunk", "_carry"
    )


def late_writes(log: DataFrame, key: list[str], seq: str = "seq", time_col: str = "written_at") -> DataFrame:
    """Writes whose source time lies behind a write committed before them for the same key."""
    writes = dedup_writes(log.select(*key, seq, time_col), seq)
    with_lead = with_running_max_before(writes, key, time_col, "_lead", seq)
    behind = (F.unix_micros(F.col("_lead")) - F.unix_micros(F.col(time_col))) / F.lit(1_000_000.0)
    return with_lead.where(F.col("_lead") > F.col(time_col)).select(
        *key, seq, time_col, behind.alias("behind_seconds")
    )


def unlogged_changes(log: DataFrame, present: DataFrame, key: list[str], value_cols: list[str]) -> DataFrame:
    """What a version log lacks to describe ``present``: one write per key whose states differ.

    A key of ``present`` is written with its values, a key that only the log has as ``deleted``
    with the logged values. Exact repeats in ``present`` count once; a key with two different
    rows there is left out, since nothing says which one holds. ``seq`` and the time are the caller's.
    """
    image = F.struct(*[F.col(c).alias(c) for c in value_cols])
    rows = present.groupBy(*key).agg(F.min(image).alias("_low"), F.max(image).alias("_high"))
    logged = current_state(log, key, value_cols, with_seq=False).select(*key, image.alias("_old"))
    pairs = rows.join(logged, key, "full").where(F.col("_low").eqNullSafe(F.col("_high")))
    kept = F.coalesce("_low", "_old")
    return pairs.where(~F.col("_low").eqNullSafe(F.col("_old"))).select(
        *key, *[kept[c].alias(c) for c in value_cols], F.col("_low").isNull().alias("deleted")
    )
