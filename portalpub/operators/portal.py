"""Calls to the open-data portal, made from executors.

A *transport* is a picklable callable ``transport(action, body, attempt)``
returning ``(http_status, reply_text)``; it runs inside Python workers, one
request per row, one transport per partition. ``attempt`` counts the calls
made so far for the same target, starting at 1, so a transport can look a
name up before creating it again.

Calls happen in ``mapInPandas`` and the replies are written to Parquet once
and read back before any join or log: a lazy plan would otherwise repeat the
calls on every action. While a step runs, each task also notes its replies
about once a second. After a stop in the middle of the step, a rerun takes the
noted replies and sends only the other calls. A call whose reply wasn't noted
any more, or that a retried task sends again, counts as a repeat: updates are
safe to repeat and creations are looked up first.
"""

from __future__ import annotations

import hashlib
import json
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portalpub.functions.json_fields import reply_id
from portalpub.sources.files import exists, is_complete, open_filesystem, qualified

PACKAGE_CREATE = "package_create"
# Changes only the fields that are sent; the package's resources stay.
PACKAGE_PATCH = "package_patch"
RESOURCE_CREATE = "resource_create"
RESOURCE_UPDATE = "resource_update"

Transport = Callable[[str, dict, int], tuple]

# Default number of partitions (and so of concurrent connections) calling the
# portal; the cluster's size must not decide how hard the portal is hit.
DEFAULT_CALL_PARTITIONS = 16


def _md5(text: str) -> str:
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def _ok(obj_id: str) -> tuple[int, str]:
    return 200, json.dumps({"success": True, "result": {"id": obj_id}})


@dataclass(frozen=True)
class DryRunPortal:
    """A portal stand-in for rehearsals: no network, deterministic ids.

    Packages get ``pkg-`` + MD5 of their name, resources ``res-`` + MD5 of
    their package id, and an update returns the id it was sent. A call that
    lacks the field its id comes from is refused with status 400.
    """

    def id_for(self, action: str, body: dict) -> str | None:
        if action == PACKAGE_CREATE:
            return None if body.get("name") is None else "pkg-" + _md5(body["name"])
        if action == RESOURCE_CREATE:
            return None if body.get("package_id") is None else "res-" + _md5(body["package_id"])
        if action in (RESOURCE_UPDATE, PACKAGE_PATCH):
            return body.get("id")
        return None

    def __call__(self, action: str, body: dict, attempt: int = 1) -> tuple[int, str]:
        obj_id = self.id_for(action, body)
        if obj_id is None:
            return 400, json.dumps({"success": False, "error": {"message": "missing field"}})
        return _ok(obj_id)


@dataclass(frozen=True)
class FlakyDryRunPortal(DryRunPortal):
    """Like :class:`DryRunPortal`, but the first attempt of a call whose id
    would end in ``fail_suffix`` fails with status 409; later attempts succeed."""

    fail_suffix: str = "0"

    def __call__(self, action: str, body: dict, attempt: int = 1) -> tuple[int, str]:
        obj_id = self.id_for(action, body)
        if obj_id is not None and attempt <= 1 and obj_id.endswith(self.fail_suffix):
            return 409, json.dumps({"success": False})
        return super().__call__(action, body, attempt)


@dataclass(frozen=True)
class HttpPortal:
    """The portal's action API over HTTPS: ``POST <base_url>/api/3/action/<action>``.

    ``load_api_key`` runs on the executor, so the key never travels in a plan.
    Before a creation is repeated, the package is looked up by name, and a resource by its
    name in its package.
    """

    base_url: str
    load_api_key: Callable[[], str]
    timeout: float = 30.0

    def _post(self, action: str, body: dict) -> tuple[int | None, str | None]:
        request = urllib.request.Request(
            f"{self.base_url.rstrip('/')}/api/3/action/{action}",
            data=json.dumps(body).encode("utf-8"),
            headers={"Content-Type": "application/json", "Authorization": self.load_api_key()},
            method="POST",
        )
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as reply:
                return reply.status, reply.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
        except (urllib.error.URLError, TimeoutError):
            return None, None

    def __call__(self, action: str, body: dict, attempt: int = 1) -> tuple[int | None, str | None]:
        if action == PACKAGE_CREATE and attempt > 1 and body.get("name"):
            status, text = self._post("package_show", {"id": body["name"]})
            if status == 200:
                return status, text
        if action == RESOURCE_CREATE and attempt > 1 and body.get("package_id"):
            status, text = self._post("package_show", {"id": body["package_id"]})
            if status == 200:
                for resource in json.loads(text)["result"].get("resources", []):
                    if resource.get("name") == body.get("name"):
                        return status, json.dumps({"success": True, "result": resource})
        return self._post(action, body)


REPLY_FIELDS = [
    T.StructField("http_status", T.IntegerType(), True),
    T.StructField("reply", T.StringType(), True),
]


CALL_KEY = "call_key"
NOTES_SCHEMA = T.StructType([T.StructField(CALL_KEY, T.StringType(), True), *REPLY_FIELDS])
NOTE_SECONDS = 1.0


class _Notes:
    """Replies that a task has received, written to a file of their own about once a second."""

    def __init__(self, folder: str):
        self.folder, self.lines, self.since = folder, [], time.monotonic()

    def add(self, key: str, status: int | None, text: str | None) -> None:
        self.lines.append(json.dumps({CALL_KEY: key, "http_status": status, "reply": text}))
        if time.monotonic() - self.since >= NOTE_SECONDS:
            self.write()

    def write(self) -> None:
        if self.lines:
            filesystem, inner = open_filesystem(f"{self.folder}/{uuid.uuid4().hex}.json")
            with filesystem.open_output_stream(inner) as out:
                out.write(("\n".join(self.lines) + "\n").encode("utf-8"))
        self.lines, self.since = [], time.monotonic()


def _caller(action: str, transport: Transport, body_col: str, attempt_col: str | None, notes_path: str, resumed: bool):
    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        context = TaskContext.get()
        # What an earlier run or task of this step began may have been sent already.
        repeated = resumed or (context is not None and context.attemptNumber() > 0)
        notes = _Notes(notes_path)
        try:
            for pdf in batches:
                statuses, replies = [], []
                for i, (key, body) in enumerate(zip(pdf[CALL_KEY], pdf[body_col])):
                    attempt = 1 if attempt_col is None else int(pdf[attempt_col].iloc[i])
                    if repeated:
                        attempt = max(attempt, 2)
                    if body is None:
                        statuses.append(None)
                        replies.append(None)
                        continue
                    try:
                        status, text = transport(action, json.loads(body), attempt)
                    except Exception as err:  # whatever went wrong with one call, the others go on
                        status, text = None, repr(err)
                    statuses.append(status)
                    replies.append(text)
                    notes.add(key, status, text)
                out = pdf.drop(columns=CALL_KEY)
                out["http_status"] = pd.array(statuses, dtype="Int32")
                out["reply"] = pd.Series(replies, dtype=object)
                yield out
        finally:
            notes.write()

    return call


def call_portal(
    spark: SparkSession,
    calls: DataFrame,
    action: str,
    transport: Transport,
    store_path: str,
    body_col: str = "body",
    attempt_col: str | None = None,
    partitions: int | None = None,
    ordered_by: tuple[str, str] | None = None,
) -> DataFrame:
    """Send one ``action`` per row of ``calls`` and return the rows with
    ``http_status``, ``reply``, ``id`` (from the reply) and ``error``.

    The partition count caps the number of concurrent connections
    (``DEFAULT_CALL_PARTITIONS`` unless given). With ``ordered_by`` =
    (target column, order column), calls to one target are sent by one task
    in that order, so the last call a target gets is its newest. Replies
    are stored at ``store_path`` and read back, so the calls run exactly once
    per successful task. If all replies of an earlier run are there already, they
    are read and nothing is sent; if that run was stopped, only calls without a noted reply
    are sent (a call is known by all values of its row).
    """
    if not is_complete(store_path):
        _send(spark, calls, action, transport, store_path, body_col, attempt_col, partitions, ordered_by)
    stored = spark.read.parquet(store_path)
    ident = reply_id("reply")
    error = F.when(ident.isNull(), F.coalesce(F.col("http_status").cast("string"), F.lit("no reply")))
    return stored.withColumn("id", ident).withColumn("error", error)


def _send(spark, calls, action, transport, store_path, body_col, attempt_col, partitions, ordered_by) -> None:
    n = partitions or min(spark.sparkContext.defaultParallelism, DEFAULT_CALL_PARTITIONS)
    schema = T.StructType(calls.schema.fields + REPLY_FIELDS)
    notes_path = qualified(spark, f"{store_path}-notes")
    resumed = exists(notes_path)
    waiting, answered = calls.withColumn(CALL_KEY, F.sha2(F.to_json(F.struct(*calls.columns)), 256)), None
    if resumed:
        # The files are listed here, so notes of this run are not taken for earlier ones.
        noted = spark.read.schema(NOTES_SCHEMA).json(notes_path).where(F.col(CALL_KEY).isNotNull()).dropDuplicates([CALL_KEY])
        answered = waiting.join(noted, CALL_KEY).select(*schema.names)
        waiting = waiting.join(noted, CALL_KEY, "left_anti")
    else:
        filesystem, inner = open_filesystem(notes_path)
        filesystem.create_dir(inner)
    if ordered_by is None:
        spread = waiting.repartition(n)
    else:
        target, order = ordered_by
        spread = waiting.repartition(n, target).sortWithinPartitions(target, order)
    replied = spread.mapInPandas(_caller(action, transport, body_col, attempt_col, notes_path, resumed), schema)
    if answered is not None:
        replied = replied.unionByName(answered)
    replied.write.mode("overwrite").parquet(store_path)
