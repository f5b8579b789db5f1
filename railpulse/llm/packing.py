"""Packing tokenized documents into rows of equal length, written as binary matrices.

Best fit, longest first: each piece goes to the open row that it fills most tightly. A segment tree
over the possible free lengths finds that row in a few steps. Packing works on blocks of
neighbouring documents inside a task, so nothing is shuffled and memory is bounded by the block.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from railpulse.sources.readers import read_table, table_path

# Split rule of the published byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROW_TOKENS = 2048
BLOCK_TOKENS = 4_000_000
MATRIX_ROWS = 512


def best_fit_rows(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Indices of the pieces in each row; no piece may be longer than ``capacity``.

    Pieces are placed from the longest to the shortest, ties in input order. The tree holds for
    every range of free lengths whether a row with that much space is open.
    """
    leaves = 1 << capacity.bit_length()
    open_rows = bytearray(2 * leaves)
    with_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    rows: list[list[int]] = []

    def mark(space: int, there: int) -> None:
        node = leaves + space
        open_rows[node] = there
        while (node := node >> 1) and open_rows[node] != (now := open_rows[2 * node] | open_rows[2 * node + 1]):
            open_rows[node] = now

    def tightest(length: int) -> int:
        """The smallest free length of at least ``length``, or -1."""
        node = leaves + length
        if open_rows[node]:
            return length
        while node > 1 and (node & 1 or not open_rows[node + 1]):
            node >>= 1
        if node <= 1:
            return -1
        node += 1
        while node < leaves:
            node = 2 * node if open_rows[2 * node] else 2 * node + 1
        return node - leaves

    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        space = tightest(length)
        if space < 0:
            row, space = len(rows), capacity
            rows.append([])
        else:
            row = with_space[space].pop()
            if not with_space[space]:
                mark(space, 0)
        rows[row].append(piece)
        if left := space - length:
            if not with_space[left]:
                mark(left, 1)
            with_space[left].append(row)
    return rows


def pack(documents: DataFrame, ranks_file: str, row_tokens: int = ROW_TOKENS, block_tokens: int = BLOCK_TOKENS,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """Matrices of token ids, a few hundred packed rows each.

    Every document is encoded whole and closed by an end token, the id after the last rank. Documents
    longer than a row are cut into full rows and a rest, so no token is lost. Null and empty texts
    leave their end token alone. An empty table gives no matrix. Columns:

    * ``partition``, ``matrix``: place of the matrix; ``n_rows``, ``row_tokens``: its shape
    * ``ids``, ``positions``: little-endian integers of ``item_bytes`` each, row by row. Positions start
      again at 0 with every piece; the unused end of a row holds the end token at position 0
    * ``lengths``: for each row, the cumulative lengths of its pieces, from 0
    * ``documents``, ``offsets``: for each row, the document of each piece and where in it the piece starts
    """
    with open(ranks_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    end = max(ranks.values()) + 1
    item = np.dtype("<u2") if max(end, row_tokens) < 1 << 16 else np.dtype("<u4")
    schema = pa.schema([
        ("partition", pa.int32()), ("matrix", pa.int32()), ("n_rows", pa.int32()), ("row_tokens", pa.int32()),
        ("item_bytes", pa.int32()), ("ids", pa.binary()), ("positions", pa.binary()),
        ("lengths", pa.list_(pa.list_(pa.int32()))), ("documents", pa.list_(pa.list_(pa.int64()))),
        ("offsets", pa.list_(pa.list_(pa.int64())))])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        partition, matrix, held = TaskContext.get().partitionId(), 0, 0
        pieces: list[tuple[int | None, int, np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal matrix, held
            rows = best_fit_rows(np.array([len(ids) for _, _, ids in pieces], np.int64), row_tokens)
            for start in range(0, len(rows), MATRIX_ROWS):
                part = rows[start:start + MATRIX_ROWS]
                ids, positions = np.full((len(part), row_tokens), end, item), np.zeros((len(part), row_tokens), item)
                lengths = []
                for r, row in enumerate(part):
                    at = [0]
                    for piece in row:
                        tokens = pieces[piece][2]
                        ids[r, at[-1]:at[-1] + len(tokens)] = tokens
                        positions[r, at[-1]:at[-1] + len(tokens)] = np.arange(len(tokens))
                        at.append(at[-1] + len(tokens))
                    lengths.append(at)
                yield pa.RecordBatch.from_pylist([{
                    "partition": partition, "matrix": matrix, "n_rows": len(part), "row_tokens": row_tokens,
                    "item_bytes": item.itemsize, "ids": ids.tobytes(), "positions": positions.tobytes(),
                    "lengths": lengths, "documents": [[pieces[p][0] for p in row] for row in part],
                    "offsets": [[pieces[p][1] for p in row] for row in part]}], schema)
                matrix += 1
            pieces.clear()
            held = 0

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = encoding.encode_to_numpy(text.as_py() or "", disallowed_special=()).astype(item)
                tokens = np.append(tokens, item.type(end))
                for start in range(0, len(tokens), row_tokens):
                    pieces.append((doc, start, tokens[start:start + row_tokens]))
                held += len(tokens)
                if held >= block_tokens:
                    yield from flush()
        yield from flush()

    return documents.select(key, text).mapInArrow(
        apply, "partition int, matrix int, n_rows int, row_tokens int, item_bytes int, ids binary, positions binary, "
               "lengths array<array<int>>, documents array<array<bigint>>, offsets array<array<bigint>>")


def packed_documents(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """Every document of the folder's ``documents`` table, packed into rows of 2,048 tokens."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(read_table(spark, table_path(folder, "documents")), ranks_file)
