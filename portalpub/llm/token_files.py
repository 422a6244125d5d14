"""Token ids of a corpus in binary files.

A file holds the documents of one range of ids, in order:

* the token ids of all its documents, Simple-8b coded in blocks of 256;
* the number of words of each block (uint32), so that reading can start anywhere;
* per document its id (int64), whether the id is NULL (uint8) and its number of tokens (int64);
* a footer of four int64: tokens, words, blocks, documents, and the eight bytes ``TOKENS8B``.

All numbers are little-endian.
"""

from __future__ import annotations

import re
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portalpub.llm import simple8b
from portalpub.session import work_root
from portalpub.sources.files import open_filesystem, qualified

MAGIC = b"TOKENS8B"
FOOTER_BYTES = 4 * 8 + len(MAGIC)
MARKS = (".", ",", "!", "?", ";", ":")
MANIFEST = "path string, range_no int, documents bigint, tokens bigint"


class Pieces(dict):
    """Token ids (uint32 bytes) of text pieces after a fixed ``lead``, each piece encoded once.

    Long pieces aren't kept, and the cache starts anew when it is full.
    """

    def __init__(self, tokenizer, lead: str, most: int = 900_000):
        super().__init__()
        self.tokenizer, self.lead, self.most = tokenizer, lead, most
        self.marks = {mark: self._encode(mark) for mark in MARKS}

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, piece: str) -> bytes:
        if piece[-1:] in MARKS and piece[-2:-1].isalpha():
            # The tokenizer never joins a letter and the mark after it.
            ids = self[piece[:-1]] + self.marks[piece[-1]]
        else:
            ids = self._encode(self.lead + piece)
        if len(piece) <= 32:
            if len(self) >= self.most:
                self.clear()
            self[piece] = ids
        return ids


class TextEncoder:
    """Encodes texts piece by piece with a byte-level tokenizer.

    Such a tokenizer always starts a new word at a single space or line break between two other
    characters, so the ids of the pieces between them, in a row, are those of the text.
    """

    def __init__(self, tokenizer):
        self.words, self.starts = Pieces(tokenizer, " "), Pieces(tokenizer, "")
        self.single_space = re.compile(r"(?<=\S) (?=\S)").split

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        # Printable text has no white space but the plain space.
        plain = text.replace("\n", "").isprintable() and text[0] not in " \n" and text[-1] not in " \n"
        if not plain or "  " in text or " \n" in text or "\n " in text or "\n\n" in text:
            first, *rest = self.single_space(text)
            return self.starts[first] + b"".join(map(self.words.__getitem__, rest))
        lines = []
        for line in text.split("\n"):
            first, *rest = line.split(" ")
            lines.append(self.starts[first] + b"".join(map(self.words.__getitem__, rest)))
        return self.starts["\n"].join(lines)


def text_encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder of this process.

    Spark runs many tasks in one Python worker, and what one has encoded serves the next. The encoder is
    kept with the tokenizers module because the code of a task is sent by value and keeps nothing itself.
    """
    import tokenizers

    kept = vars(tokenizers).setdefault("_text_encoders", {})
    if tokenizer_file not in kept:
        kept[tokenizer_file] = TextEncoder(tokenizers.Tokenizer.from_file(tokenizer_file))
    return kept[tokenizer_file]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) into files in ``folder``, in ascending ``doc_id`` order.

    Each document's ids are followed by ``end_id``; NULL text is empty text. Repeated ids stand
    side by side, a NULL id comes first, and an empty table gives no file. Returns the manifest,
    one row per file: ``path``, ``range_no`` (the files' order), ``documents``, ``tokens``. Only files in
    the manifest belong to the corpus: a task that is run again writes a file of its own.
    """
    spark = docs.sparkSession
    work_root(spark)
    target = qualified(spark, folder)
    run = uuid.uuid4().hex

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()
        task = TaskContext.get()
        out = None
        waiting: list[bytes] = []
        held = words = 0
        block_words: list[np.ndarray] = []
        ids: list[int | None] = []
        tokens: list[int] = []

        def flush(last: bool) -> None:
            nonlocal held, words, waiting
            values = np.frombuffer(b"".join(waiting), "<u4")
            cut = len(values) if last else len(values) // simple8b.BLOCK * simple8b.BLOCK
            coded, sizes = simple8b.encode(values[:cut])
            out.write(coded.astype("<u8").tobytes())
            block_words.append(sizes)
            words += len(coded)
            waiting, held = [values[cut:].tobytes()], 4 * (len(values) - cut)

        for batch in batches:
            for at in range(0, len(batch), 64):
                part = batch.slice(at, 64)
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    if out is None:
                        filesystem, inner = open_filesystem(target)
                        name = f"tokens-{task.partitionId():06d}-{run}-{task.taskAttemptId()}.bin"
                        filesystem.create_dir(inner, recursive=True)
                        out = filesystem.open_output_stream(f"{inner}/{name}")
                    coded = encoder.encode(text or "") + end
                    ids.append(doc_id)
                    tokens.append(len(coded) // 4)
                    waiting.append(coded)
                    held += len(coded)
                    if held >= 1 << 21:
                        flush(last=False)
        if out is None:
            return
        flush(last=True)
        sizes = np.concatenate(block_words)
        out.write(sizes.astype("<u4").tobytes())
        out.write(np.array([i or 0 for i in ids], "<i8").tobytes())
        out.write(np.array([i is None for i in ids], "u1").tobytes())
        out.write(np.array(tokens, "<i8").tobytes())
        out.write(np.array([sum(tokens), words, len(sizes), len(ids)], "<i8").tobytes() + MAGIC)
        out.close()
        yield pa.RecordBatch.from_pydict({
            "path": [f"{target}/{name}"], "range_no": pa.array([task.partitionId()], pa.int32()),
            "documents": [len(ids)], "tokens": [sum(tokens)],
        })

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(write, MANIFEST).checkpoint()


def read_token_files(manifest: DataFrame) -> DataFrame:
    """The documents of a corpus as its files hold them, in pieces of bounded size.

    Returns per document ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of its ids as little-endian uint32).
    """
    earlier = Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("path", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                filesystem, inner = open_filesystem(path)
                with filesystem.open_input_file(inner) as file:
                    yield from _documents(file, start)

    # A number of its own keeps Spark from putting many small tasks into one.
    return files.repartition(max(manifest.count(), 1), "path").mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_ids(file, blocks_at_once: int = 4096) -> Iterator[np.ndarray]:
    """The token ids of one open file, in pieces."""
    total, words, blocks, _ = _footer(file)
    sizes = np.frombuffer(file.read_at(4 * blocks, 8 * words), "<u4").astype(np.int64)
    at = 0
    for first in range(0, blocks, blocks_at_once):
        part = sizes[first : first + blocks_at_once]
        coded = np.frombuffer(file.read_at(8 * int(part.sum()), 8 * at), "<u8")
        at += len(coded)
        yield simple8b.decode(coded, part, min(len(part) * simple8b.BLOCK, total - first * simple8b.BLOCK))


def _footer(file) -> list[int]:
    footer = file.read_at(FOOTER_BYTES, file.size() - FOOTER_BYTES)
    if footer[-len(MAGIC) :] != MAGIC:
        raise ValueError("not a token file")
    return np.frombuffer(footer[: -len(MAGIC)], "<i8").tolist()


def _documents(file, start: int) -> Iterator[pa.RecordBatch]:
    _, words, blocks, documents = _footer(file)
    at = 8 * words + 4 * blocks
    ids = np.frombuffer(file.read_at(8 * documents, at), "<i8")
    missing = np.frombuffer(file.read_at(documents, at + 8 * documents), "u1").astype(bool)
    tokens = np.frombuffer(file.read_at(8 * documents, at + 9 * documents), "<i8")
    sums = np.zeros(documents, np.int64)
    doc, left, crc = 0, int(tokens[0]), 0
    for values in token_ids(file):
        data = memoryview(values.astype("<u4").tobytes())
        while len(data):
            part = data[: 4 * left]
            crc = zlib.crc32(part, crc)
            left -= len(part) // 4
            data = data[len(part) :]
            if not left:
                sums[doc] = crc
                doc, crc = doc + 1, 0
                left = int(tokens[doc]) if doc < documents else 0
    yield pa.RecordBatch.from_pydict({
        "doc_id": pa.array(ids, mask=missing), "start": start + np.cumsum(tokens) - tokens, "n_tokens": tokens, "ids_crc32": sums,
    })
