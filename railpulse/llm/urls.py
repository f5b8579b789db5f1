"""URL filters: fixed rules first, then words hidden in host names.

Host names join words without spaces. The most likely split under word counts of the pages' texts
is found for each host, and naive Bayes scores the words of host and path.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

from railpulse.llm.rows import per_value
from railpulse.operators.ranking import broadcast_small
from railpulse.session import materialize
from railpulse.sources.readers import read_table, table_path

# Host and path beginnings with their verdicts.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
# Words that hardly stand in the address of a page that is wanted.
PLAIN = frozenset("""adserver betting casino escort gambling jackpot keygen payday poker porn roulette slots viagra warez
    xxx""".split())
# Words that ordinary pages use too. Two different ones make an address an example of unwanted pages.
DOUBTFUL = frozenset("""ads adult bet bets bingo bonus cheap crack download free gamble instant loan loans lottery pharmacy
    pills replica sex sexy spam torrent track tracker win""".split())
UNWANTED = PLAIN | DOUBTFUL
# How sure the classifier is of a word before it has seen it: as if it had met it so often, shared as all words are.
PRIOR_WORDS = 2.0
# How much of the way from an average address to a blocked one a single word can go, unless it is one of PLAIN.
ONE_WORD = 0.6
# Share of all words that each unwanted one has at least; short ones are part of too many other words.
LEAST_SHARE, SHORT_SHARE = 2e-4, 1e-6
LONGEST_WORD = 24
# What a browser doesn't show of a page's source.
UNSEEN = r"(?is)<!--.*?-->|<(script|style|noscript|template|iframe)\b.*?</\1\s*>|<[^>]*+>|&#?\w+;"
BUCKETS = 1 << 16


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both are empty for null and for addresses without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule that fits the host, or a domain above it, and the beginning of the path; else null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, beginning = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + beginning),
                           F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def split_words(name: dict | None) -> list[str]:
    """Most likely split of ``name["host"]`` under ``name["counts"]``, a map from its known parts.

    Runs of letters are split; digits and marks stand between them. An unknown part is the less
    likely the longer it is, so known words win wherever they fit.
    """
    counts, total = dict(name["counts"] or ()), max(name["total"] or 0, 1)
    words: list[str] = []
    for run in "".join(c if c.isalpha() else " " for c in name["host"]).split():
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(run) + 1):
            best.append(max((best[start][0] + (math.log(counts[part] / total) if (part := run[start:end]) in counts
                                               else -math.log(total) - 2.3 * (end - start)), start)
                            for start in range(max(0, end - LONGEST_WORD), end)))
        at, found = len(run), []
        while at:
            found.append(run[best[at][1]:at])
            at = best[at][1]
        words += reversed(found)
    return words


def segment_hosts(hosts: DataFrame, words: DataFrame) -> DataFrame:
    """``host`` and ``words`` for each different ``host``, given ``word`` and ``times`` of a corpus.

    Only the counts that can matter to a host travel to it: those of its own substrings.
    """
    hosts = hosts.where(F.col("host") != "").select("host").distinct()
    starts = F.sequence(F.lit(1), F.length("host"))
    parts = hosts.select("host", F.explode(starts).alias("start")).select(
        "host", F.explode(F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("host") - F.col("start") + 1)))
        .alias("size"), "start").select("host", F.substring("host", F.col("start"), F.col("size")).alias("word"))
    parts = parts.where(F.col("word").rlike("^[a-z]+$")).distinct()
    total = words.agg(F.sum("times")).first()[0]
    known = parts.join(words, "word").groupBy("host").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "times"))).alias("counts"))
    named = hosts.join(known, "host", "left").select(
        "host", F.struct("host", "counts", F.lit(total).cast("long").alias("total")).alias("name"))
    return named.select("host", per_value(F.col("name"), ArrayType(StringType()), lambda: split_words).alias("words"))


def count_words(texts: DataFrame, text: str) -> DataFrame:
    """``word`` and ``times`` over all rows: runs of a-z in lower case, of two letters or more."""
    return (texts.select(F.explode(F.regexp_extract_all(F.lower(text), F.lit("[a-z]{2,}"), 0)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("times")))


def add_unwanted(words: DataFrame, unwanted: frozenset[str] = UNWANTED) -> DataFrame:
    """``words`` with at least a small count for each of ``unwanted``, so that names are split at them."""
    total = words.agg(F.sum("times")).first()[0] or 0
    least = [(w, math.ceil(max(total, 1) * (LEAST_SHARE if len(w) > 3 else SHORT_SHARE))) for w in sorted(unwanted)]
    return (words.unionByName(words.sparkSession.createDataFrame(least, "word string, times long"))
            .groupBy("word").agg(F.max("times").alias("times")))


def visible_text(html: Column) -> Column:
    """Title and text of a page without markup, scripts and styles."""
    return F.regexp_replace(html, UNSEEN, " ")


def fit_bayes(tokens: DataFrame) -> np.ndarray:
    """Log odds of each token bucket, and at the end those of an address as such.

    Addresses with a word of ``PLAIN`` or two of ``DOUBTFUL`` are the examples to block, all others those
    to allow. A word that no example holds says nothing, and no single word outside ``PLAIN`` is enough
    to block an address. Tokens share a fixed number of buckets, so the model has one size for every corpus.
    """
    words = lambda of: F.array(*map(F.lit, sorted(of)))
    bad = F.arrays_overlap("tokens", words(PLAIN)) | (F.size(F.array_intersect("tokens", words(DOUBTFUL))) > 1)
    rows = tokens.select(bad.alias("bad"), "tokens")
    pages = rows.agg(F.count_if("bad"), F.count_if(~F.col("bad"))).first()
    counts = (rows.select("bad", F.explode("tokens").alias("token"))
              .groupBy("bad", bucket(F.col("token")).alias("bucket")).agg(F.count(F.lit(1)).alias("times")).toArrow())
    times = np.zeros((2, BUCKETS))
    times[counts["bad"].to_numpy(zero_copy_only=False).astype(int), counts["bucket"].to_numpy()] += counts["times"].to_numpy()
    share = (times.sum(axis=1) + 1) / (times.sum() + 2)
    seen = times + PRIOR_WORDS * share[:, None]
    weights = np.log(seen[1] / seen[0]) - math.log(share[1] / share[0])
    average = math.log((pages[0] + 1) / (pages[1] + 1))
    plain = tokens.sparkSession.range(1).select(F.transform(words(PLAIN), bucket)).first()[0]
    enough = weights[plain]
    weights = np.minimum(weights, ONE_WORD * max(0.0, -average))
    weights[plain] = np.maximum(enough, 1 - min(0.0, average))
    return np.append(weights, average)


def bucket(token: Column) -> Column:
    return F.pmod(F.xxhash64(token), F.lit(BUCKETS))


def judge(pages: DataFrame, texts: Column, url: str = "url", rules: dict[str, str] = RULES) -> DataFrame:
    """``pages`` with a struct ``judged`` of host, path, rule, verdict and the classifier's ``score`` to block.

    Host names are split by the words of ``texts``. Every row stays, repeated ones too. Addresses that are
    null or have no host are scored like any other without words. All columns keep their values; only one
    that is itself called ``judged`` is replaced.
    """
    host, path = split_url(pages[url])
    counts = materialize(count_words(pages.select(texts.alias("text")), "text"), name="page-words")
    hosts = materialize(segment_hosts(pages.select(host.alias("host")), add_unwanted(counts)), name="host-words")
    words = broadcast_small(hosts, 100_000)
    tokens = F.concat(F.coalesce(words["words"], F.array().cast("array<string>")),
                      F.regexp_extract_all(F.lower(path), F.lit("[a-z]+"), 0))
    joined = pages.join(words, host == words["host"], "left")
    weights = fit_bayes(joined.select(tokens.alias("tokens")))

    def score(buckets: list[int]) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, weights[-1] + sum(weights[b] for b in buckets)))))

    scored = joined.select(*(pages[c] for c in pages.columns if c != "judged"), F.struct(
        host.alias("host"), path.alias("path"), matching_rule(host, path, rules).alias("rule"),
        per_value(F.transform(tokens, bucket), DoubleType(), lambda: score).alias("score")).alias("judged"))
    own = F.when(F.col("judged.score") > 0.5, F.lit("block")).otherwise(F.lit("allow"))
    verdict = reduce(lambda rest, r: F.when(F.col("judged.rule") == r, F.lit(rules[r])).otherwise(rest), rules, own)
    return scored.withColumn("judged", F.struct("judged.host", "judged.path", "judged.rule", verdict.alias("verdict"),
                                                "judged.score"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule, verdict and score for the address of every page."""
    pages = read_table(spark, table_path(folder, "pages")).select("page_id", "url", "html")
    return judge(pages, visible_text(F.col("html"))).select("page_id", "judged.*")
