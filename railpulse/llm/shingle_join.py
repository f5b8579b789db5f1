"""N-gram Jaccard join by a blocked sparse product of documents and word n-grams.

1. Documents with equal sets of n-grams become one. Exact copies cost nothing after that.
2. Two sets above the threshold differ in few n-grams. Cut by hash into one part more than that, they
   agree on at least one whole part, and on a third of all parts on average. Documents may link only if
   they have equal parts. Common phrases rarely fill a part, which keeps documents apart that merely
   share a passage.
3. Documents that may link, directly or through others, are dealt into blocks of bounded size. Each pair
   of blocks multiplies its document by n-gram incidence with its transpose, which gives the overlap of
   every pair, and drops the pairs below the bound that their sizes set.
4. Links that pass become components. A block passes on a spanning tree of its links, not all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm.components import connected
from railpulse.llm.rows import small_batches
from railpulse.operators.ranking import broadcast_small
from railpulse.session import materialize
from railpulse.sources.readers import read_table, table_path

BLOCK_DOCUMENTS = 512
# Of large sets this many parts are compared. A pair at the threshold agrees on each with a chance of over a
# third, so one pair in 10**8 is missed; pairs above the threshold agree on more.
MOST_PARTS = 48
# From so many parts on, an empty part is no sign of a link, and one equal part isn't enough for it.
PARTS_WITHOUT_EMPTY, PARTS_WITHOUT_SINGLE = 12, 24
# Sets with empty parts are dealt anew so many times at most; hardly any needs more than three.
MOST_DEALS = 12
# Odd multipliers that spread sums of word hashes over 64 bits.
SPREAD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def shingles(text: str | None, words_each: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word n-grams.

    A-Z are lower-cased and words are runs without ASCII white space. A shorter text is one n-gram as a
    whole; a text without words, or null, has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if len(words) < words_each:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    mixed = np.zeros(len(words) - words_each + 1, np.uint64)
    for i in range(words_each):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * SPREAD[1] + each[i:i + len(mixed)] * SPREAD[0]
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


@lru_cache(maxsize=65536)
def size_classes(size: int, percent: int) -> tuple[tuple[int, int], ...]:
    """The two ranges of sizes a set of ``size`` is compared in, with the number of parts for each.

    Linked sets have sizes that fall into one class or two neighbouring ones, so each range spans two.
    """
    bounds = [0, 1]
    while bounds[-1] <= size:
        bounds.append(-(-bounds[-1] * 100 // percent))
    largest = (bounds[-1] - 1, -(-bounds[-1] * 100 // percent) - 1)
    return tuple((most, 2 * most * (100 - percent) // (100 + percent) + 1) for most in largest)


def part_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """One key for each part of a set, equal for two sets that agree on that part.

    Short sets may link by a part that is empty in both. That alone says nothing, so the set is dealt into
    parts anew, by other hashes, and each of these gives a key instead.
    """
    keys = []
    for most, parts in size_classes(len(hashes), percent):
        if parts == 1:  # only equal sets can link, and those are one already
            continue
        used = min(parts, MOST_PARTS)
        cuts = np.array([(i << 64) // parts for i in range(1, used + 1) if i < parts], np.uint64)
        waiting = [(hashes, np.array([most], np.uint64) * SPREAD[2], 0)]
        while waiting:
            dealt, label, times = waiting.pop()
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(dealt, dtype=np.uint64)])
            at = np.concatenate([[0], np.searchsorted(dealt, cuts), [len(dealt)]])[:used + 1]
            mixed = (sums[at[1:]] - sums[at[:-1]] + np.arange(used, dtype=np.uint64) * SPREAD[1] + label) * SPREAD[0]
            mixed ^= mixed >> np.uint64(31)
            full = at[1:] > at[:-1]
            if parts < PARTS_WITHOUT_EMPTY and times < MOST_DEALS and not full.all():
                anew = (dealt ^ (dealt >> np.uint64(29))) * SPREAD[1]
                anew = np.sort(anew ^ (anew >> np.uint64(32)))
                waiting += [(anew, mixed[i:i + 1], times + 1) for i in np.flatnonzero(~full)]
            keys.append(mixed[full | (parts < PARTS_WITHOUT_EMPTY) & (times == MOST_DEALS)])
    return np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)


def set_key(hashes: np.ndarray) -> int | None:
    """A number for the whole set; null for the empty one."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(hashes.tobytes())).view(np.int64)) if len(hashes) else None


def linked_pairs(sets: list[np.ndarray], first: np.ndarray, second: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Linked pairs of one row of ``first`` and one of ``second``, both masks over ``sets``.

    Rows of the product are made one at a time: the documents of a row's n-grams are counted. A row
    whose shared n-grams can't reach the bound for its size is not made at all.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    grams, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = times[grams] > 1
    reachable = np.bincount(row[shared], minlength=len(sets))
    column = shared & second[row]
    by_gram = np.argsort(grams[column], kind="stable")
    holders = row[column][by_gram]
    starts = np.searchsorted(grams[column][by_gram], np.arange(len(times) + 1))
    ends = np.cumsum(sizes)
    for x in np.flatnonzero(first & (100 * reachable >= percent * sizes)):
        own = grams[ends[x] - sizes[x]:ends[x]]
        begin, count = starts[own], starts[own + 1] - starts[own]
        at = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
        overlap = np.bincount(holders[at], minlength=len(sets))
        links = (overlap > 0) & (100 * overlap >= percent * (sizes[x] + sizes - overlap))
        for y in np.flatnonzero(links & second):
            if x != y:
                yield int(x), int(y)


def join_similar(documents: DataFrame, words_each: int = 3, percent: int = 90, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for every row of ``documents``.

    Two documents link when their common n-grams are ``percent`` of all n-grams of both, or more. The
    component is named by its smallest key. Texts without words link with nothing and name their own
    component, as do rows without a key, whose component is null unless others have the same set.
    Repeated rows are copies like any others.
    """
    spark = documents.sparkSession
    kept = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [shingles(t, words_each) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(map(set_key, sets), pa.int64()),
                 pa.array([part_keys(s, percent) for s in sets], pa.list_(pa.int64())),
                 pa.array([size_classes(len(s), percent)[0][1] < PARTS_WITHOUT_SINGLE for s in sets], pa.bool_())],
                names=["id", "size", "set", "parts", "small"])

    measured = materialize(kept.mapInArrow(measure, "id long, size long, set long, parts array<long>, small boolean"),
                           spark, "shingles")
    # Each part links the sets that have it to the smallest of them.
    parts = measured.where(F.size("parts") > 0).select("set", "small", F.explode("parts").alias("part"))
    common = (parts.groupBy("part").agg(F.min("set").alias("least"), F.max("set").alias("most"))
              .where("least < most").select("part", "least"))
    alike = (parts.join(common, "part").where(F.col("set") != F.col("least")).groupBy("set", "least")
             .agg(F.count(F.lit(1)).alias("equal"), F.max("small").alias("small")).where("small or equal > 1"))
    families = connected(alike.select("set", "least"))
    families = families.union(families.select("root", "root").distinct()).toDF("set", "family")
    named = measured.where(F.col("set").isNotNull()).groupBy("set").agg(F.min("id").alias("name"))
    wanted = materialize(families.join(named, "set").where(F.col("name").isNotNull()), spark, "families")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [shingles(t, words_each) for t in batch.column("text").to_pylist()]
            same = pa.array([set_key(s) == k for s, k in zip(sets, batch.column("set").to_pylist())], pa.bool_())
            hashes = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("name"), batch.column("family"), hashes],
                                             names=["name", "family", "hashes"]).filter(same)

    texts = kept.join(broadcast_small(wanted), F.col("id") == F.col("name")).select("name", "set", "family", "text")
    members = materialize(texts.mapInArrow(collect, "name long, family long, hashes array<long>"), spark, "members")
    sizes = members.groupBy("family").agg(F.count(F.lit(1)).alias("members"))
    shared_blocks = max(1, math.ceil(members.count() / BLOCK_DOCUMENTS))
    placed = (members.join(sizes, "family")
              .withColumn("blocks", F.ceil(F.col("members") / BLOCK_DOCUMENTS).cast("int"))
              # Small families share a block; large ones have blocks of their own.
              .withColumn("group", F.when(F.col("blocks") > 1, F.col("family"))
                          .otherwise(F.pmod(F.xxhash64("family"), F.lit(shared_blocks))))
              .withColumn("block", F.pmod(F.xxhash64("name"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    paired = placed.select("group", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                           "block", "name", "hashes")

    def multiply(rows: pd.DataFrame) -> pd.DataFrame:
        names, block = rows["name"].to_numpy(), rows["block"].to_numpy()
        sets = [np.asarray(h, np.int64).view(np.uint64) for h in rows["hashes"]]
        root = list(range(len(names)))

        def find(x: int) -> int:
            while root[x] != x:
                root[x] = x = root[root[x]]
            return x

        tree = []
        for x, y in linked_pairs(sets, block == rows["i"].iat[0], block == rows["j"].iat[0], percent):
            if (a := find(x)) != (b := find(y)):
                root[a] = b
                tree.append((names[x], names[y]))
        return pd.DataFrame(tree, columns=["a", "b"], dtype="int64")

    links = paired.groupBy("group", "i", "j").applyInPandas(multiply, "a long, b long")
    roots = connected(links).select(F.col("node").alias("name"), "root")
    # Stored first, so that the last join can split the rows of a large group of copies among tasks.
    components = materialize(named.join(roots, "name", "left").select(
        "set", F.coalesce("root", "name").alias("component")), spark, "components")
    return measured.select("id", "size", "set").join(components, "set", "left").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word sequences."""
    return join_similar(read_table(spark, table_path(folder, "documents")))
