"""Byte-pair encoding with word ends, and its inverse, for vocabularies in the tokenizers JSON format.

A word is merged in a contiguous array: its parts and the ranks of neighbouring pairs lie side by
side, the lowest rank is found by scanning, the boundary between that pair is deleted, and only the
two ranks beside it are looked up again. Words are short, so scanning beats any heap, and all words
of one length are merged together. The few long ones (text without spaces) take a heap, because
scanning them would be quadratic.
"""

from __future__ import annotations

import heapq
import json
import os
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import regex as re
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from railpulse.sources.readers import read_table, table_path

NO_RANK = 1 << 30
LONG_WORD = 100
CACHED_WORDS = 200_000
ROWS_PER_BATCH = 500
# Unicode white space; str.split() would also split at the control characters 1C to 1F.
WHITE_SPACE = re.compile("[\\s--[\x1c-\x1f]]+", re.V1)
SEPARATORS = re.compile("[\x1c-\x1f]")
# The vocabulary's split rule within a word that is in lower case.
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{L}\p{N}]+")
# From here on, lower-casing and letter classes are left to the tokenizers library.
LATIN_END = "\u0250"


def byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable bytes stand for themselves, all others for the characters from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class WordEncoder:
    """Token ids of whole texts, and the text that ids stand for.

    Encoded words are kept, up to ``CACHED_WORDS``; after that the memory is emptied and refilled.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        if model["type"] != "BPE" or spec["decoder"] or model["continuing_subword_prefix"] or model["unk_token"]:
            raise ValueError("only BPE vocabularies with word ends and without a decoder are supported")
        ids, end = model["vocab"], model["end_of_word_suffix"] or ""
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.size = len(ids)
        self.first = np.array([ids[c] for c in byte_characters()])
        self.last = np.array([ids[c + end] for c in byte_characters()])
        self.bytes = {c: b for b, c in enumerate(byte_characters())}
        self.merged = np.array([ids[a + b] for a, b in pairs])
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in (*ids.items(), *self.special.items())}
        self.library = Tokenizer.from_str(vocabulary)
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.ids_of: dict[str, bytes] = {}
        self.text_of: dict[str, str] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of neighbouring tokens; ``NO_RANK`` if they never merge."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.order[at], NO_RANK)

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of every word. Words of one length are merged side by side, a row each."""
        found: list[list[int]] = [[]] * len(words)
        by_length = defaultdict(list)
        for i, word in enumerate(words):
            by_length[len(word)].append(i)
        for length, members in by_length.items():
            letters = np.frombuffer(b"".join([words[i] for i in members]), np.uint8).reshape(-1, length)
            parts = np.concatenate([self.first[letters[:, :-1]], self.last[letters[:, -1:]]], axis=1)
            if length > LONG_WORD:
                for i, row in zip(members, parts.tolist()):
                    found[i] = self._merge_long(row)
                continue
            which, beside = np.array(members), self.ranks(parts[:, :-1], parts[:, 1:])
            while len(which):
                width = parts.shape[1]
                lowest = beside.argmin(axis=1) if width > 1 else np.zeros(len(which), int)
                rank = beside[np.arange(len(which)), lowest] if width > 1 else np.full(len(which), NO_RANK)
                for i, row in zip(which[rank == NO_RANK].tolist(), parts[rank == NO_RANK].tolist()):
                    found[i] = row
                open_ = rank < NO_RANK
                which, parts, beside, lowest, rank = (x[open_] for x in (which, parts, beside, lowest, rank))
                if not len(which):
                    break
                # Drop the boundary behind each lowest pair, then look up the ranks on either side of it.
                row, column = np.arange(len(which)), np.arange(width - 1)
                parts[row, lowest] = self.merged[rank]
                parts = np.take_along_axis(parts, column + (column > lowest[:, None]), axis=1)
                beside = np.take_along_axis(beside, column[:-1] + (column[:-1] >= lowest[:, None]), axis=1)
                for side in (lowest - 1, lowest):
                    inside = (side >= 0) & (side < width - 2)
                    r, c = row[inside], side[inside]
                    beside[r, c] = self.ranks(parts[r, c], parts[r, c + 1])
        return found

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges in n log n: a heap of pairs over a linked list of parts."""
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        start = self.ranks(np.array(parts[:-1]), np.array(parts[1:])).tolist()
        heap = [(rank, a, parts[a], parts[a + 1]) for a, rank in enumerate(start) if rank < NO_RANK]
        heapq.heapify(heap)
        while heap:
            rank, a, left, right = heapq.heappop(heap)
            b = after[a]
            if b < 0 or parts[a] != left or parts[b] != right:
                continue
            parts[a], parts[b], after[a] = int(self.merged[rank]), -1, after[b]
            if after[b] >= 0:
                before[after[b]] = a
            for x, y in ((before[a], a), (a, after[a])):
                if x >= 0 and y >= 0 and (rank := int(self.ranks(np.array(parts[x]), np.array(parts[y])))) < NO_RANK:
                    heapq.heappush(heap, (rank, x, parts[x], parts[y]))
        return [p for p in parts if p >= 0]

    def pieces(self, word: str) -> list[bytes]:
        """What the vocabulary splits a run without white space into, in lower case and composed form."""
        if word.isascii() or max(word) < LATIN_END and is_normalized("NFC", word):
            return [p.encode() for p in PIECES.findall(word.lower())]
        normal = self.library.normalizer.normalize_str(word)
        return [bytes(map(self.bytes.__getitem__, p)) for p, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]

    def learn(self, words: set[str]) -> None:
        """Encode the words that aren't known yet."""
        if len(self.ids_of) > CACHED_WORDS:
            self.forget()
        new = [w for w in words if w not in self.ids_of]
        pieces = [self.pieces(w) for w in new]
        distinct = list(dict.fromkeys(p for of in pieces for p in of))
        ids_of = dict(zip(distinct, self.merge(distinct)))
        for word, of in zip(new, pieces):
            ids = [i for p in of for i in ids_of[p]]
            self.ids_of[word], self.text_of[word] = array("i", ids).tobytes(), self.decode(ids)

    def forget(self) -> None:
        """Drop all words learned so far."""
        self.ids_of.clear()
        self.text_of.clear()

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, str]]:
        """For each whole text its ids, packed to 32 bits, and the text they decode to; null counts as empty."""
        words = [self.split(t or "") for t in texts]
        self.learn(set().union(*words) - self.special.keys())
        for name, i in self.special.items():
            self.ids_of[name], self.text_of[name] = array("i", [i]).tobytes(), name
        ids_of, text_of = self.ids_of.__getitem__, self.text_of.__getitem__
        return [(b"".join(map(ids_of, of)), " ".join(filter(None, map(text_of, of)))) for of in words]

    def split(self, text: str) -> list[str]:
        """Runs without white space; the names of special tokens stand alone."""
        words: list[str] = []
        for part in self.specials.split(text) if "<|" in text else (text,):
            if part in self.special:
                words.append(part)
            elif SEPARATORS.search(part):
                words += filter(None, WHITE_SPACE.split(part))
            else:
                words += part.split()
        return words

    def decode(self, ids: list[int]) -> str:
        """The vocabulary's tokens for ``ids``, joined by one space."""
        return " ".join([self.names[i] for i in ids])


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> WordEncoder:
    """One encoder for each Python worker, kept between its tasks, which leave no words in it."""
    return WordEncoder(vocabulary)


def encode_texts(documents: DataFrame, vocabulary_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``ids`` (array of int) and ``decoded`` for every row; other columns are left out.

    Null and empty texts give no ids and an empty text; repeated rows are encoded each. Strings of
    special tokens in a text become those tokens. The vocabulary is read here and sent to the tasks.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = documents.sparkSession.sparkContext.broadcast(f.read())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary.value)
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BATCH):
                rows = batch.slice(start, ROWS_PER_BATCH)
                packed, decoded = zip(*words.encode(rows.column(1).to_pylist()))
                ends = array("i", [0])
                for ids in packed:
                    ends.append(ends[-1] + len(ids) // 4)
                values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(packed))])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
                yield pa.RecordBatch.from_arrays([rows.column(0), ids, pa.array(decoded, pa.string())],
                                                 names=[key, "ids", "decoded"])
        words.forget()  # the worker's next task may be another step, which needs the memory

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(apply, f"`{key}` {kind}, ids array<int>, decoded string")


def token_digests(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text they decode to."""
    vocabulary_file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_texts(read_table(spark, table_path(folder, "documents")), vocabulary_file)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
