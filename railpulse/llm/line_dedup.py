"""Lines that stand in several documents are kept in one of them only.

Lines are hashed and dealt out in ranges of hash, document and position, so each task reads its lines in
that order and knows a repeated one by the first of its run. A very common line fills several ranges. Each
task therefore hands on the lines at its ends, at most two per task, and the first document of these is
settled afterwards.

Texts are not moved for this. The result is a bitmap per document that says which lines stay.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from railpulse.llm.rows import per_value
from railpulse.session import materialize
from railpulse.sources.readers import read_table, table_path

SPACE = b" \t\n\x0b\x0c\r"
# Lines that a task hashes before it hands them on.
BLOCK_LINES = 100_000
NO_ID = 2**63 - 1

LINE = "high long, low long, id long, version long, position int"


def document_key(key: str, text: str) -> dict[str, Column]:
    """What tells documents apart: the id, and a hash of the text for documents that share one."""
    return {"id": F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)), "version": F.xxhash64(text)}


def hashed_lines(least_chars: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A 128-bit hash of every line of at least ``least_chars`` characters, white space around it and case left out."""
    def block(hashes: list[bytes], places: list[tuple[int, int, int]]) -> pa.RecordBatch:
        halves = np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2)
        ids = np.array(places, np.int64).reshape(-1, 3)
        return pa.RecordBatch.from_arrays(
            [pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(ids[:, 0]), pa.array(ids[:, 1]),
             pa.array(ids[:, 2].astype(np.int32))], ["high", "low", "id", "version", "position"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes: list[bytes] = []
        places: list[tuple[int, int, int]] = []
        for batch in batches:
            for doc, version, text in zip(*(batch[c].to_pylist() for c in ("id", "version", "text"))):
                for position, line in enumerate((text or b"").lower().split(b"\n")):
                    line = line.strip(SPACE)
                    if len(line) >= 4 * least_chars or len(line.decode("utf-8", "replace")) >= least_chars:
                        hashes.append(hashlib.blake2b(line, digest_size=16).digest())
                        places.append((doc, version, position))
                if len(hashes) >= BLOCK_LINES:
                    yield block(hashes, places)
                    hashes, places = [], []
        if hashes:
            yield block(hashes, places)

    return run


def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of lines in order of hash, document and position: those outside the first document of their hash.

    They come without a hash. All lines of the task's first hash, and one without a position for its last
    hash, come with the hash, because other tasks may hold earlier documents with it.
    """
    def rows(table: np.ndarray, open_ones: np.ndarray, marks: bool = False) -> pa.RecordBatch:
        columns = [pa.array(table[:, i], mask=~open_ones) for i in (0, 1)] + [pa.array(table[:, i]) for i in (2, 3)]
        positions = pa.array(table[:, 4].astype(np.int32), mask=np.full(len(table), marks))
        return pa.RecordBatch.from_arrays([*columns, positions], ["high", "low", "id", "version", "position"])

    first = head = None
    for batch in batches:
        if not len(batch):
            continue
        table = np.column_stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.schema.names])
        first = table[0, :2] if first is None else first
        table = table if head is None else np.vstack([head, table])
        starts = np.append(True, (table[1:, :2] != table[:-1, :2]).any(axis=1))
        heads = table[np.maximum.accumulate(np.where(starts, np.arange(len(table)), 0))]
        open_ones = (table[:, :2] == first).all(axis=1)
        given = open_ones | (table[:, 2:4] != heads[:, 2:4]).any(axis=1)
        given[0] &= head is None
        yield rows(table[given], open_ones[given])
        head = heads[-1]
    if head is not None and (head[:2] != first).any():
        yield rows(head[None], np.array([True]), marks=True)


def packed(dropped: list[int]) -> bytes:
    """A compressed bitmap with whole bytes up to the last dropped line, 1 where a line stays."""
    keep = np.ones((max(dropped) // 8 + 1) * 8, bool)
    keep[dropped] = False
    return zlib.compress(np.packbits(keep).tobytes())


def line_keeps(documents: DataFrame, key: str = "doc_id", text: str = "text", least_chars: int = 10) -> DataFrame:
    """Keep bitmaps of all documents that lose lines: ``id``, ``version`` and ``keep``.

    A line that stands in several documents, white space around it and the case of A-Z left out, stays
    in the document with the smallest id and goes from all others. Within that document all its copies
    stay. Lines of fewer than ``least_chars`` characters always stay. Bit i of ``keep``, once
    decompressed, is 1 if line i stays; lines beyond the end of the bitmap stay.

    ``id`` and ``version`` are those of ``document_key``. Repeated rows count as one document; different
    texts with the same id are ordered by a hash of the text. Documents without an id come last and count
    as one if their texts are equal. A null or empty text has no line to lose.
    """
    columns = document_key(key, text) | {"text": F.col(text).cast("binary")}
    lines = documents.select(*[c.alias(name) for name, c in columns.items()]).mapInArrow(hashed_lines(least_chars), LINE)
    order = ["high", "low", "id", "version", "position"]
    lines = materialize(lines, documents.sparkSession, "line-hashes")
    ordered = lines.repartitionByRange(*order).sortWithinPartitions(*order)
    found = materialize(ordered.mapInArrow(repeats, LINE), documents.sparkSession, "repeated-lines")
    document = F.struct("id", "version")
    ends = found.where("high IS NOT NULL").groupBy("high", "low").agg(F.min(document).alias("first"))
    dropped = (found.where("position IS NOT NULL").join(F.broadcast(ends), ["high", "low"], "left")
               .where(F.col("first").isNull() | (F.col("first") != document)))
    return dropped.groupBy("id", "version").agg(F.collect_set("position").alias("dropped")).select(
        "id", "version", per_value(F.col("dropped"), BinaryType(), lambda: packed).alias("keep"))


def thin(document: dict) -> dict:
    """The text of a document without the lines that its bitmap leaves out, and how many lines it had and lost."""
    lines = (document["text"] or b"").split(b"\n")
    keep = np.ones(len(lines), bool)
    if document["keep"]:
        bits = np.unpackbits(np.frombuffer(zlib.decompress(document["keep"]), np.uint8))[:len(lines)].astype(bool)
        keep[:len(bits)] = bits
    kept = b"\n".join(line for line, stays in zip(lines, keep) if stays)
    return {"n_lines": len(lines), "n_dropped": len(lines) - int(keep.sum()), "text": kept}


def thinned(documents: DataFrame, keeps: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row of ``documents`` as ``document``, and ``thinned``: n_lines, n_dropped and the text that is left, as UTF-8 bytes."""
    kind = StructType().add("n_lines", LongType()).add("n_dropped", LongType()).add("text", BinaryType())
    rows = documents.select(F.struct("*").alias("document"), *[c.alias(name) for name, c in document_key(key, text).items()])
    content = F.struct(F.col("document")[text].cast("binary").alias("text"), "keep")
    return rows.join(keeps, ["id", "version"], "left").select("document", per_value(content, kind, lambda: thin).alias("thinned"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each of the folder's ``documents`` has and loses, and a hash of the text that is left."""
    documents = read_table(spark, table_path(folder, "documents")).select("doc_id", "text")
    found = thinned(documents, line_keeps(documents))
    return found.select("document.doc_id", "thinned.n_lines", "thinned.n_dropped", F.sha2("thinned.text", 256).alias("kept_sha256"))
