"""Toxicity: restore disguised words, then score the restored text.

Writers hide insults behind look-alike characters, spacing and repetition. Each disguised word spans
a lattice of the letters it may stand for; the best path under a character model of the corpus is
taken as what was meant. The score comes from words that labelled toxic texts use and others don't.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm.boosted_trees import Forest, fit
from railpulse.llm.rows import small_batches
from railpulse.session import materialize
from railpulse.sources.readers import read_table, table_path

MAX_TRAINING_DOCUMENTS = 10_000
CACHED_WORDS = 200_000
# Letters that a character may stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
    "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "¡": "i", "*": "aeiou", "#": "aeiou", "%": "aeiou",
}
# Log probability of leaving out a mark, a letter that repeats the one before, and a space between single characters.
SKIP_MARK, SKIP_REPEAT, SKIP_SPACE = -2.0, -1.0, -0.5
OUTER_MARKS = re.compile(r"""^["'(\[{<*#%&.,;:?-]+|(?:[^\w@$]|[$@](?=[^\w])|(?<=[$@])[$@]|_)+$""")
LETTERS = re.compile(r"[^\W\d_]+")
# Scripts without spaces between words: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003ffff]+")
# Three or more single characters with spaces between them; each may have marks around it.
SINGLE = r"""["'(\[]*[^\s.,;:|"'()\[\]-][.,;:!?"')\]]*"""
SPACED_LETTERS = re.compile(rf"(?<!\S){SINGLE}(?:\s+{SINGLE}){{2,}}(?!\S)")
SPACES = re.compile(r"\s+")
TRIPLED = re.compile(r"(.)\1\1")
# Characters of the model: 26 letters and the word end, in contexts of three.
END, SYMBOLS = 26, 27
START = (END, END, END)


def count_characters(documents: DataFrame, text: str = "text") -> DataFrame:
    """How often each letter a-z, or the end of the word, follows each three letters, over all texts.

    ``gram`` numbers the four in base 27. Everything but a-z ends a word. At most 27**4 rows, whatever
    the corpus, as every task adds up its own texts first.
    """
    code = np.full(256, END, np.int64)
    code[97:123] = code[65:91] = np.arange(26)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**4, np.int64)
        for batch in batches:
            for value in batch.column(0).to_pylist():
                letters = code[np.frombuffer(f"   {value or ''} ".encode("utf-8", "replace"), np.uint8)]
                one = letters[2:-1]
                two = np.where(one == END, END, letters[1:-2])
                three = np.where(two == END, END, letters[:-3])
                gram = ((three * SYMBOLS + two) * SYMBOLS + one) * SYMBOLS + letters[3:]
                seen, times = np.unique(gram[(one != END) | (letters[3:] != END)], return_counts=True)
                total[seen] += times
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["gram", "times"])

    return (documents.select(text).mapInArrow(apply, "gram long, times long")
            .groupBy("gram").agg(F.sum("times").alias("times")))


def character_model(counts: DataFrame, weight: float = 5.0) -> np.ndarray:
    """Log probability of each symbol after three others; short contexts back up rare long ones."""
    rows = counts.toArrow()
    times = np.zeros(SYMBOLS**4)
    times[rows["gram"].to_numpy()] = rows["times"].to_numpy()
    times = times.reshape((SYMBOLS,) * 4)
    chance = np.full(SYMBOLS, 1 / SYMBOLS)
    for known in range(4):
        of = times.sum(axis=tuple(range(3 - known)))
        chance = (of + weight * chance) / (of.sum(axis=-1, keepdims=True) + weight)
    return np.log(chance).astype(np.float32)


class Restorer:
    """The plain lower-case words that a run without white space, or of single characters, may stand for."""

    def __init__(self, model: np.ndarray):
        self.model = model

    def decode(self, run: str) -> list[str]:
        """Words on the best path through the lattice of ``run``: each state keeps the last three letters.

        Marks and spaces may stand for a letter, be left out, or end a word.
        """
        best: dict[tuple[int, int, int], tuple[float, tuple | None]] = {START: (0.0, None)}
        before = ""
        for char in run:
            plain, space = "a" <= char <= "z", char.isspace()
            letters = char if plain else LOOK_ALIKES.get(char, "")
            skip = SKIP_SPACE if space else SKIP_REPEAT if char == before else None if plain else SKIP_MARK
            reached: dict[tuple[int, int, int], tuple[float, tuple | None]] = {}
            for state, (score, said) in best.items():
                steps = [(score + float(self.model[(*state, ord(x) - 97)]), (said, x), (*state[1:], ord(x) - 97))
                         for x in letters]
                if skip is not None:
                    steps.append((score + skip * (plain or state != START), said, state))
                if not plain and state != START:
                    steps.append((score + float(self.model[(*state, END)]), (said, " "), START))
                for total, path, to in steps:
                    if to not in reached or total > reached[to][0]:
                        reached[to] = (total, path)
            best, before = reached, before if space else char
        said = max(((score + (state != START) * float(self.model[(*state, END)]), n, said)
                    for n, (state, (score, said)) in enumerate(best.items())), key=lambda end: end[:2])[2]
        letters = []
        while said:
            said, letter = said
            letters.append(letter)
        return "".join(reversed(letters)).split()

    def __call__(self, token: str) -> tuple[str, ...]:
        """The token's own words and, if it looks disguised, the restored ones that differ.

        Of single characters with spaces between them only the restored words count.

        Where a script has no spaces, each two neighbouring characters stand for a word.
        """
        token = token.lower()
        if not token.isascii() and UNSPACED.search(token):
            return self.pairs(token)
        spaced = SPACES.search(token)
        core = OUTER_MARKS.sub("", token)
        if core.isalpha() and not TRIPLED.search(core):
            return (core,)
        plain = tuple(LETTERS.findall(token))
        disguised = plain and any("a" <= c <= "z" for c in core) and all(c < "\x80" or c in LOOK_ALIKES for c in core)
        if not disguised:
            return self(SPACES.sub("", token)) if spaced else plain
        restored = self.decode(core)
        return tuple(restored) if spaced else (*plain, *(w for w in restored if w not in plain))

    def pairs(self, token: str) -> tuple[str, ...]:
        """Neighbouring characters of scripts without spaces, and the words between them."""
        words, at = [], 0
        for run in UNSPACED.finditer(token):
            words += self(token[at:run.start()])
            words += [run[0][i:i + 2] for i in range(max(len(run[0]) - 1, 1))]
            at = run.end()
        return (*words, *self(token[at:]))


def split_runs(text: str) -> list[str]:
    """Runs without white space; three or more single characters, as in ``h e l l o``, are one run."""
    runs, at = [], 0
    for spaced in SPACED_LETTERS.finditer(text):
        runs += text[at:spaced.start()].split()
        runs.append(spaced[0])
        at = spaced.end()
    return runs + text[at:].split()


@dataclass(frozen=True)
class ToxicityModel:
    """Words with their log ratio of use in toxic and other texts, and trees over their sums."""

    characters: np.ndarray
    words: dict[str, float]
    trees: Forest


class Reader:
    """Finds all words of a text, disguised ones both as written and restored."""

    def __init__(self, characters: np.ndarray):
        self.restore = Restorer(characters)
        self.known: dict[str, tuple[str, ...]] = {}

    def words(self, text: str | None) -> list[str]:
        tokens = split_runs(text or "")
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        for t in set(tokens):
            if t not in self.known:
                self.known[t] = self.restore(t)
        return list(chain.from_iterable(map(self.known.__getitem__, tokens)))


def evidence(words: list[str], weights: dict[str, float]) -> list[float]:
    """What the trees see of a text: sum of weights, how many words have one, their share, kinds, and length."""
    found = [s for s in words if s in weights]
    return [sum(map(weights.__getitem__, found)), len(found), len(found) / max(len(words), 1), len(set(found)),
            float(np.log1p(len(words)))]


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", least_ratio: float = 3.0,
                 doubt: float = 5.0, max_documents: int = MAX_TRAINING_DOCUMENTS) -> ToxicityModel:
    """Character model of all ``documents``, and a classifier of at most ``max_documents`` labelled ones.

    A word counts once for each pair of neighbours it appears between. Copies of one text repeat the
    neighbours too, so they add little, however many there are. Words count as toxic if toxic texts
    use them ``least_ratio`` times as often as others, after ``doubt`` average uses are added to both.
    Rows without id or label are left out; of several labels for one id the largest holds. Without
    usable labels every text gets the same score.
    """
    characters = character_model(count_characters(documents))
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .groupBy("doc_id").agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Reader(characters).words
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label").cast(pa.int64()),
                 pa.array(list(map(words, batch.column("text").to_pylist())), pa.list_(pa.string()))],
                names=["doc_id", "label", "words"])

    worded = materialize(texts.mapInArrow(read, "doc_id long, label long, words array<string>"), name="words")
    before, after = F.concat(F.array(F.lit("")), "words"), F.concat(F.slice("words", 2, 1 << 30), F.array(F.lit("")))
    half = F.xxhash64("doc_id") % 2 == 0
    places = (worded.select("label", half.alias("half"), F.explode(
        F.arrays_zip(F.col("words").alias("word"), before.alias("before"), after.alias("after"))).alias("at"))
              .select("label", "half", F.col("at.word").alias("word"), F.xxhash64("at.before", "at.after").alias("between"))
              .distinct())
    toxic, first = F.col("label") > 0, F.col("half")
    counts = places.groupBy("word").agg(*(F.count_if(of) for of in (
        toxic & first, toxic & ~first, ~toxic & first, ~toxic & ~first))).toArrow()
    words, uses = counts[0].to_pylist(), np.array([c.to_numpy() for c in counts.columns[1:]], float).reshape(2, 2, -1)

    def weigh(uses: np.ndarray) -> dict[str, float]:
        total = np.maximum(uses.sum(axis=1, keepdims=True), 1)
        ratio = np.log(np.divide(*((uses + doubt * total / total.sum()) / total)))
        return {words[i]: float(ratio[i]) for i in np.flatnonzero(ratio >= np.log(least_ratio))}

    # The trees must see evidence as good as that of new texts: weights from the other half.
    from_second, from_first = weigh(uses[:, 1]), weigh(uses[:, 0])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [evidence(s, from_second if h else from_first)
                    for s, h in zip(batch.column("words").to_pylist(), batch.column("half").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"),
                                              pa.array(rows, pa.list_(pa.float64()))], names=["doc_id", "label", "seen"])

    rows = (worded.withColumn("half", half).mapInArrow(measure, "doc_id long, label long, seen array<double>")
            .dropDuplicates(["doc_id"]).orderBy("doc_id").toArrow())
    seen = np.array(rows["seen"].to_pylist(), float).reshape(-1, 5)
    trees = fit(seen, (rows["label"].to_numpy() > 0).astype(float), np.array([1, 1, 1, 1, 0]), min_rows=5)
    return ToxicityModel(characters, weigh(uses.sum(axis=1)), trees)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 for every whole text; null and empty texts are scored as texts without signs."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = Reader(model.characters).words
        for texts in small_batches(batches):
            seen = [evidence(words(t), model.words) for t in texts.to_pylist()]
            yield pa.array(model.trees.probability(np.array(seen, float).reshape(-1, 5)))

    apply.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(apply, "double").asNondeterministic()(text)


def held_out(key: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(key.cast("string")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of documents that aren't held out."""
    documents = read_table(spark, table_path(folder, "documents"))
    labels = read_table(spark, table_path(folder, "labels"))
    model = fit_toxicity(documents, labels.where(~held_out(F.col("doc_id"))))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                              toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
