"""Toxicity scores from a lexicon that tolerates misspelling, with context.

The lexicon is learned from labelled documents: words, and stems that begin words, which occur in toxic
documents far more often than chance allows. It forms a trie. A Levenshtein automaton runs along the
trie, so that a word is matched in one walk even if it is misspelled by one letter, the first included. The
walk's states are remembered, and most words leave the trie after a few letters.

Words that clean documents share are no misspellings, such as "crash" beside "trash". Terms that rare clean
words often come near to must be spelled right, and so must terms that few toxic documents hold.

Around each match a window of words tells quotation from abuse: quotation marks and words of reporting
count for a quotation; other matches and direct address count for abuse. A logistic regression weighs
the matches of a document, exact and misspelled, direct and quoted, and those of rare terms by themselves: some
are mere words of one toxic document that was copied often.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundusflow.llm.common import stored
from fundusflow.operators.arrow_rows import in_slices

WORD = re.compile(r"\w+")
#: Terms with fewer letters than this must be spelled right: most short words are one letter apart.
TOLERANT = 4
#: So many toxic documents must hold a term for each rare clean word one letter away, or it must be spelled right.
SUPPORT = 20
#: Terms in less than this share of the toxic documents are rare.
RARE = 0.02
STEMS = range(4, 8)
WINDOW = 6
#: Words that a worker remembers the match of; beyond that it starts afresh.
REMEMBERED = 250_000
QUOTES = re.compile(r"[\"“”„«»‹›]")
#: Words that report what others said, in English, German, French and Spanish.
REPORTING = frozenset(
    "said says called calls quote quoted word term insult sagte nannte zitat wort dit disait mot citation dijo llamó cita palabra".split()
)
#: Direct address, in the same languages.
ADDRESS = frozenset("you your du dich dein tu toi vous te eres tú usted".split())


class Lexicon:
    """A trie of terms with a Levenshtein automaton of distance 1. Terms that end in ``*`` are stems.

    Terms in ``exact`` match only if spelled right; words in ``plain`` are never taken for misspellings. ``rare``
    holds further terms, which must be spelled right and are told apart.
    """

    def __init__(self, terms: Iterable[str], exact: Iterable[str] = (), plain: Iterable[str] = (), rare: Iterable[str] = ()):
        self.children: list[dict[str, int]] = [{}]
        self.prefix = [""]
        # The edits allowed for the word and the stem that end at a node (-1: none ends there), and for any below it.
        self.word, self.stem, self.below = [-1], [-1], [0]
        exact, self.plain, self.rare = frozenset(exact), frozenset(plain), frozenset(rare)
        for term in terms:
            node, letters = 0, term.removesuffix("*")
            allowed = int(len(letters) >= TOLERANT and term not in exact)
            for letter in letters:
                self.below[node] |= allowed
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.prefix.append(self.prefix[node] + letter)
                    self.word.append(-1)
                    self.stem.append(-1)
                    self.below.append(0)
                node = self.children[node][letter]
            self.below[node] |= allowed
            (self.stem if term.endswith("*") else self.word)[node] = allowed
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.at_end: list[int] = []
        self.reached: list[int] = []
        self.known: dict[str, int] = {}
        self.start = self._state({(0, 0)})

    def _state(self, members: set[tuple[int, int]]) -> int:
        """The number of a set of (trie node, edits so far), made when it is first reached."""
        exact = {node for node, edits in members if edits == 0}
        key = frozenset((node, edits) for node, edits in members if edits == 0 or node not in exact and self.below[node])
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.steps.append({})
            self.at_end.append(min((edits for node, edits in self._ends(key) if edits <= self.word[node]), default=2))
            self.reached.append(min((edits for node, edits in key if edits <= self.stem[node]), default=2))
        return self.states[key]

    def _ends(self, members: frozenset) -> frozenset:
        """The members at the end of a word, where a letter may also be missing."""
        return members | {(child, 1) for node, edits in members if edits == 0 for child in self.children[node].values()}

    def _step(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits in self.members[state]:
            children = self.children[node]
            if letter in children:
                reached.add((children[letter], edits))
            if edits == 0:
                reached.add((node, 1))  # a letter too many
                for child in children.values():
                    reached.add((child, 1))  # another letter
                    if letter in self.children[child]:
                        reached.add((self.children[child][letter], 1))  # a letter too few
        found = self._state(reached) if reached else -1
        self.steps[state][letter] = found = found if found >= 0 and self.members[found] else -1
        return found

    def match(self, word: str) -> int:
        """The edits that turn a word into a term, 0 or 1; 2 if it takes more; 3 if it only matches a rare term."""
        if (known := self.known.get(word)) is not None:
            return known
        state, best = self.start, 2
        for letter in word:
            following = self.steps[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if state < 0:
                break
            best = min(best, self.reached[state])
        else:
            best = min(best, self.at_end[state])
        if best == 1 and word in self.plain:
            best = 2
        if best == 2 and self.rare and not self.rare.isdisjoint([word, *(word[:n] + "*" for n in STEMS if len(word) >= n)]):
            best = 3
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.known[word] = best
        return best

    def near(self, word: str) -> set[str]:
        """The terms that a word is one edit away from."""
        state, found = self.start, set()
        for letter in word:
            following = self.steps[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if state < 0:
                return found
            found.update(self.prefix[node] + "*" for node, edits in self.members[state] if edits == self.stem[node] == 1)
        return found | {self.prefix[node] for node, edits in self._ends(self.members[state]) if edits == self.word[node] == 1}


def features(text: str, lexicon: Lexicon) -> list[float]:
    """Strength of the direct and quoted matches of a text, each exact and misspelled, and of its rare terms."""
    lowered = text.lower()
    edits = {word: lexicon.match(word) for word in set(WORD.findall(lowered))}
    sums = [0.0] * 4
    if min(edits.values(), default=2) < 2:
        found = list(WORD.finditer(lowered))
        words = [m[0] for m in found]
        for at, word in enumerate(words):
            if (edit := edits.get(word, 2)) < 2:
                low, high = max(0, at - WINDOW), min(len(words), at + WINDOW + 1)
                around = words[low:at] + words[at + 1 : high]
                before, after = lowered[found[low].start() : found[at].start()], lowered[found[at].end() : found[high - 1].end() + 1]
                reported = bool(QUOTES.search(before) and QUOTES.search(after)) or not REPORTING.isdisjoint(around)
                abuse = 1 + 0.5 * sum(edits.get(w, 2) < 2 for w in around) + 0.5 * (not ADDRESS.isdisjoint(around))
                sums[2 * reported + edit] += abuse
    return [math.log1p(x) for x in (*sums, list(edits.values()).count(3))]


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon's terms, and the weights of the features with the intercept last.

    ``exact``, ``plain`` and ``rare`` are those of ``Lexicon``.
    """

    terms: tuple[str, ...]
    weights: tuple[float, ...]
    exact: tuple[str, ...] = ()
    plain: tuple[str, ...] = ()
    rare: tuple[str, ...] = ()

    def lexicon(self) -> Lexicon:
        return Lexicon(self.terms, self.exact, self.plain, self.rare)


def _term_counts(sample: DataFrame) -> DataFrame:
    """For each word and stem, the toxic and clean documents of the sample that hold it."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 1000):
            counts: tuple[Counter, Counter] = Counter(), Counter()
            for row in batch.to_pylist():
                words = set(WORD.findall(row["text"].lower()))
                counts[row["toxic"]].update(words | {w[:n] + "*" for w in words for n in STEMS if len(w) >= n})
            terms = list(counts[0].keys() | counts[1].keys())
            columns = [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in counts)]
            yield pa.RecordBatch.from_arrays(columns, ["term", "clean", "toxic"])

    made = sample.select("text", "toxic").mapInArrow(counted, "term string, clean long, toxic long")
    return made.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def fit(labelled: DataFrame, docs: DataFrame, sample_rows: int = 10_000, most_terms: int = 1000) -> ToxicityModel:
    """Learn lexicon and weights from a bounded sample of labelled documents.

    ``labelled``: ``doc_id, toxic`` (0 or 1; others are left out). The sample holds the ``sample_rows`` rows with the smallest hash of their
    id. Without toxic or without clean documents in it, every text scores the same: their share. The lexicon holds the ``most_terms``
    terms with the strongest evidence in the sample, since every scoring task gets a copy of it.
    """
    chosen = labelled.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_rows)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sample = stored(texts.join(F.broadcast(chosen), "doc_id"), "sample")  # at most sample_rows ids
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    total, toxic = sum(sizes.values()), sizes.get(1, 0)
    if toxic in (0, total):
        return ToxicityModel((), (0.0, 0.0, 0.0, 0.0, 0.0, math.log((toxic + 0.5) / (total - toxic + 0.5))))
    counts = stored(_term_counts(sample), "terms")
    # How unlikely a term's share of toxic documents is by chance (Chernoff), against the number of terms tried.
    base = toxic / total
    share = (F.col("toxic")) / (F.col("toxic") + F.col("clean"))
    rest = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - base))).otherwise(0.0)
    evidence = (F.col("toxic") + F.col("clean")) * (share * F.log(share / base) + rest)
    found = (
        counts.where(F.col("toxic") > 0)
        .withColumn("evidence", evidence)
        .where((share > max(0.8, base)) & (F.col("evidence") > math.log(counts.count()) + 2))
        .orderBy(F.desc("evidence"), "term")
        .limit(most_terms)
        .collect()
    )
    stems = {row["term"] for row in found if row["term"].endswith("*")}
    # A stem covers longer stems. Whole words stay beside it, as they may allow a misspelling where the stem does not.
    terms = tuple(
        sorted(
            t for t in (r["term"] for r in found)
            if not t.endswith("*") or not any(t[:n] + "*" in stems for n in STEMS if n < len(t) - 1)
        )
    )
    held = {r["term"]: r["toxic"] for r in found}
    rare = tuple(t for t in terms if held[t] < RARE * toxic)
    terms = tuple(t for t in terms if held[t] >= RARE * toxic)
    near = _near_words(counts, terms).collect()  # words of the sample close to a term
    # Words of a single clean document stand for those that the sample has not seen.
    unseen = Counter(term for row in near if row["clean"] == 1 for term in row["terms"])
    exact = {t for t in terms if held[t] < SUPPORT * unseen[t]}
    plain = sorted(row["term"] for row in near if row["clean"] > 1 and not exact.issuperset(row["terms"]))
    model = ToxicityModel(terms, (), tuple(sorted(exact)), tuple(plain), rare)
    rows = _sample_features(sample, model).collect()
    x, y = np.array([r["values"] for r in rows]), np.array([r["toxic"] for r in rows])
    # Misspelled insults are too few to learn from, so all documents count twice, the toxic ones once with all matches misspelled.
    again = x.copy()
    sums = np.expm1(x[y == 1, :4])
    again[y == 1, :4] = np.log1p(np.column_stack([0 * sums[:, 0], sums[:, 0] + sums[:, 1], 0 * sums[:, 2], sums[:, 2] + sums[:, 3]]))
    return replace(model, weights=_logistic(np.concatenate([x, again]), np.concatenate([y, y])))


def _near_words(counts: DataFrame, terms: tuple[str, ...]) -> DataFrame:
    """Words of clean documents that are one edit away from terms, with those terms."""

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms)
        for batch in batches:
            rows = [r | {"terms": sorted(lexicon.near(r["term"]))} for r in batch.to_pylist() if lexicon.match(r["term"]) == 1]
            schema = pa.schema([("term", pa.string()), ("clean", pa.int64()), ("terms", pa.list_(pa.string()))])
            yield pa.RecordBatch.from_pylist(rows, schema)

    words = counts.where((F.col("clean") > 0) & ~F.col("term").endswith("*")).select("term", "clean")
    return words.mapInArrow(compared, "term string, clean long, terms array<string>")


def _sample_features(sample: DataFrame, model: ToxicityModel) -> DataFrame:
    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = model.lexicon()
        for batch in in_slices(batches, 1000):
            values = _measure(batch.column("text").to_pylist(), lexicon).tolist()
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(values, pa.list_(pa.float64()))], ["toxic", "values"])

    return sample.select("toxic", "text").mapInArrow(measured, "toxic int, values array<double>")


def _measure(texts: Iterable[str | None], lexicon: Lexicon) -> np.ndarray:
    return np.array([features(text or "", lexicon) for text in texts]).reshape(-1, 5)


def _scores(texts: pa.Array, lexicon: Lexicon, model: ToxicityModel) -> np.ndarray:
    """Scores from 0 to 1 by the whole texts only; null counts as empty."""
    return 1 / (1 + np.exp(-(_measure(texts.to_pylist(), lexicon) @ np.array(model.weights[:-1]) + model.weights[-1])))


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> tuple[float, ...]:
    """Weights and, last, the intercept of a ridge-penalised logistic regression, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [1e-6])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (y - p) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(weights.tolist())


def held_out(doc_id: Column) -> Column:
    """The quarter of all documents whose labels are never learned from."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(4)) == 2


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row, from its whole text only; null counts as empty."""

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = model.lexicon()
        for batch in in_slices(batches, 1000):
            scores = pa.array(_scores(batch.column("text"), lexicon, model), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def clean_documents(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """The rows that score below ``threshold``, with all their columns.

    Each row is judged where it is read, so that nothing is joined or shuffled and ids play no part.
    """

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = model.lexicon()
        for batch in in_slices(batches, 1000):
            yield batch.filter(pa.array(_scores(batch.column("text"), lexicon, model) < threshold))

    return docs.mapInArrow(clean, docs.schema)
