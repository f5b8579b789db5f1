"""Quality rules: document statistics, two fixed rules, and boosted trees over the statistics.

The trees learn what the fixed rules miss from labelled documents. Scores can only fall as
symbols, repeated lines, repeated phrases or capitals grow, so no sample can teach the model that
more junk is better.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm.boosted_trees import Forest, fit
from railpulse.sources.readers import read_table, table_path

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Features of the trees and the direction in which each may move the score (0: either).
FEATURES = {
    "words_log": 0, "mean_word_chars": 0, "symbols_per_word": -1, "dup_lines_share": -1,
    "repeat_words_share": -1, "distinct_words_share": 0, "capitals_share": -1, "digits_share": 0,
    "marks_per_word": 0, "exclamations_per_word": -1, "bars_per_word": -1, "words_per_line": 0,
    "short_words_share": 0, "wide_bytes_share": 0,
}
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"
MAX_TRAINING_DOCUMENTS = 20_000


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found at least twice, all of its places included."""
    if len(words) < 4:
        return 0
    codes = dict(zip(dict.fromkeys(words), range(len(words))))
    a = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
    first = a[:-2] * len(codes) + a[1:-1]
    if len(codes) > 2_000_000:  # the product of three codes would leave 64 bits
        first = np.unique(first, return_inverse=True)[1]
    windows, place, times = np.unique(first * len(codes) + a[2:], return_inverse=True, return_counts=True)
    if len(windows) == len(place):
        return 0
    again, covered = times[place] > 1, np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:len(again) + shift] |= again
    return int(covered.sum())


def text_statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts named in ``COUNTS`` and the values of ``FEATURES``; a null text counts as empty.

    Words are runs of anything but ASCII white space. Everything is counted over the whole text.
    """
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    n = len(words)
    of = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    chars = int(of[:128].sum() + of[192:].sum() - of[list(SPACES)].sum())
    lines = [x for x in data.split(b"\n") if x.strip()]
    distinct = len(set(words))
    symbols, dup_lines, repeats = int(of[list(SYMBOLS)].sum()), len(lines) - len(set(lines)), repeated_words(words)
    letters = int(of[65:91].sum() + of[97:123].sum())
    each = max(n, 1)
    short = int((np.fromiter(map(len, words), np.int64, n) <= 3).sum())
    return [n, chars, symbols, dup_lines, repeats], [
        float(np.log1p(n)), chars / each, symbols / each, dup_lines / max(len(lines), 1), repeats / each,
        distinct / each, int(of[65:91].sum()) / max(letters, 1), int(of[48:58].sum()) / max(chars, 1),
        int(of[list(b".,;:?")].sum()) / each, int(of[33]) / each, int(of[124]) / each, n / max(len(lines), 1),
        short / each, int(of[192:].sum()) / max(chars, 1)]


def judge(text: Column, forest: Forest, least: float = 0.5, min_words: int = 50,
          max_repeat_percent: int = 50) -> Column:
    """A struct of the counts, ``base_failed``, ``quality`` (0 to 1) and ``kept`` for every text.

    ``base_failed`` marks texts with too few words or too many repeated ones; these are never kept.
    All others are kept if the trees give them a quality of ``least`` or more.
    """
    kind = pa.struct([*((c, pa.int64()) for c in COUNTS), ("base_failed", pa.bool_()), ("quality", pa.float64()),
                      ("kept", pa.bool_())])

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            both = [text_statistics(t) for t in texts.to_pylist()]
            counts = np.array([c for c, _ in both], np.int64).reshape(-1, len(COUNTS))
            quality = forest.probability(np.array([v for _, v in both], float).reshape(-1, len(FEATURES)))
            failed = (counts[:, 0] < min_words) | (100 * counts[:, 4] > max_repeat_percent * counts[:, 0])
            yield pa.StructArray.from_arrays(
                [*map(pa.array, counts.T), pa.array(failed), pa.array(quality), pa.array(~failed & (quality >= least))],
                fields=list(kind))

    apply.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    counts_type = ",".join(f"{c}:long" for c in COUNTS)
    returns = f"struct<{counts_type},base_failed:boolean,quality:double,kept:boolean>"
    return F.arrow_udf(apply, returns).asNondeterministic()(text)


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality",
                max_documents: int = MAX_TRAINING_DOCUMENTS) -> Forest:
    """Trees fitted on at most ``max_documents`` labelled documents, picked by a hash of their id.

    Rows without an id or label are left out; of several labels for one id the smallest holds.
    Without usable labels the trees keep every document.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .groupBy("doc_id").agg(F.min(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("label").cast(pa.float64()),
                 pa.array([text_statistics(t)[1] for t in b.column("text").to_pylist()], pa.list_(pa.float64()))],
                names=["doc_id", "label", "features"])

    rows = (texts.mapInArrow(measure, "doc_id long, label double, features array<double>")
            .dropDuplicates(["doc_id"]).orderBy("doc_id").toArrow())
    features = np.array(rows["features"].to_pylist(), float).reshape(-1, len(FEATURES))
    if not len(features):
        return fit(features, np.ones(0), np.array(list(FEATURES.values())))
    return fit(features, rows["label"].to_numpy(), np.array(list(FEATURES.values())))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document of the folder's ``documents`` table."""
    documents = read_table(spark, table_path(folder, "documents"))
    forest = fit_quality(documents, read_table(spark, table_path(folder, "labels")))
    return documents.select("doc_id", judge(F.col("text"), forest).alias("r")).select(
        "doc_id", *(f"r.{c}" for c in COUNTS), "r.base_failed", "r.kept", "r.quality")
