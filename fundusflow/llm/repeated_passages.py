"""Remove passages that documents share, found by suffix automata over shards of the corpus.

A window is a number of consecutive words; it repeats if its words also start anywhere else. Comparing every document with an
automaton of the whole corpus would take time with the square of its size, so texts meet only where they can agree. The
16-word sequence with the smallest hash in a window is its anchor, and equal windows have equal anchors. Neighbouring
windows mostly share one, and together they make up a stretch of text. Stretches whose anchor occurs once are done with.

The others are dealt into shards by anchor. Equal stretches count as one with a weight, however many there are. Each shard
gets a suffix automaton, whose states know how often their words occur; its stretches are streamed through
it, and a window repeats if the state that it leads to occurs more than once. Where an anchor has very many different
surroundings, such as a common line, its windows are counted one by one instead, spread over the cluster.

Texts are stored once and never shuffled: what is found about them is filed by the part of the table that they lie in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundusflow.llm.common import column_bytes, stored
from fundusflow.operators.arrow_rows import in_slices
from fundusflow.session import work_dir
from fundusflow.sources.storage import open_filesystem, qualified

ANCHOR_WORDS = 16
#: Words of an automaton, and different stretches with one anchor that share it.
SHARD_WORDS = 50_000
SURROUNDINGS = 1000
#: Rows, and text, handled at a time, unless one document is longer.
SLICE_ROWS = 1000
SLICE_BYTES = 2 << 20
REMEMBERED_WORDS = 200_000


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash of two."""
    found = a * np.uint64(0x9E3779B97F4A7C15) + b
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(32))


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every ``length`` neighbouring words, from the hashes of single words."""
    if length == 1:
        return words
    half = sequence_hashes(words, length // 2)
    both = _mixed(half[: -(length // 2)], half[length // 2 :])
    return both if length % 2 == 0 else _mixed(both[:-1], words[length - 1 :])


def smallest_places(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the smallest of every ``width`` neighbouring values, the first on ties."""
    places, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        left, right = places[:-step], places[step:]
        places = np.where(values[right] < values[left], right, left)
        size += step
    return places


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(word)
        return found


def find_stretches(texts: list[list[bytes]], length: int, known: _WordHashes) -> tuple[np.ndarray, ...]:
    """Stretches of windows with one anchor: anchor, hash of the stretch, text number, first word and number of windows."""
    ends = np.cumsum([len(words) for words in texts])
    words = np.fromiter((known[word] for text in texts for word in text), np.uint64, ends[-1])
    if len(words) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    anchors = sequence_hashes(words, ANCHOR_WORDS)
    places = smallest_places(anchors, length - ANCHOR_WORDS + 1)
    of_text = np.searchsorted(ends, np.arange(len(places)), side="right")
    inside = np.flatnonzero(np.arange(len(places)) + length <= ends[of_text])
    places = places[inside]
    first = np.flatnonzero(np.diff(places, prepend=-1))
    count = np.diff(first, append=len(places))
    start = inside[first]
    # The first and the last window cover the whole stretch.
    windows = sequence_hashes(words, length)
    stretch = _mixed(_mixed(windows[start], windows[start + count - 1]), count.astype(np.uint64))
    number = of_text[start]
    begin = np.concatenate([[0], ends])[number]
    return anchors[places[first]].view(np.int64), stretch.view(np.int64), number, start - begin, count


class SuffixAutomaton:
    """All word sequences of some stretches, with the number of places where each occurs."""

    def __init__(self) -> None:
        self.following, self.link, self.length, self.count = [{}], [-1], [0], [0]

    def _copy(self, before: int, word: bytes, state: int) -> int:
        """Split the shorter sequences off a state, from ``before`` on."""
        self.following.append(dict(self.following[state]))
        self.link.append(self.link[state])
        self.length.append(self.length[before] + 1)
        self.count.append(0)
        self.link[state] = new = len(self.link) - 1
        while before >= 0 and self.following[before].get(word) == state:
            self.following[before][word] = new
            before = self.link[before]
        return new

    def _reach(self, last: int, word: bytes) -> int:
        following, length = self.following, self.length
        state = following[last].get(word)
        if state is not None:
            return state if length[state] == length[last] + 1 else self._copy(last, word, state)
        new, before = len(length), last
        following.append({})
        length.append(length[last] + 1)
        self.link.append(0)
        self.count.append(0)
        while before >= 0 and word not in following[before]:
            following[before][word] = new
            before = self.link[before]
        if before >= 0:
            state = following[before][word]
            self.link[new] = state if length[state] == length[before] + 1 else self._copy(before, word, state)
        return new

    def add(self, words: list[bytes], times: int) -> None:
        last = 0
        for word in words:
            last = self._reach(last, word)
            self.count[last] += times

    def add_up(self) -> None:
        """Give every state the occurrences of the longer sequences that end with it. Call once, after adding."""
        for state in np.argsort(self.length)[:0:-1].tolist():
            self.count[self.link[state]] += self.count[state]

    def repeated(self, words: list[bytes], length: int) -> int:
        """Which windows of ``length`` words occur more than once, as bits."""
        state, found = 0, 0
        for place, word in enumerate(words, 1 - length):
            state = self.following[state][word]
            while self.length[self.link[state]] >= length:
                state = self.link[state]
            if place >= 0 and self.count[state] > 1:
                found |= 1 << place
        return found


def _join_keys(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Join rows with a table that has one row per key and, as ``rows``, the number of rows with that key.

    The at most 1000 keys that more than a thousandth of all rows share are sent to every task; only the others are shuffled.
    """
    least = rows.count() / 1000
    common = F.broadcast(keys.where(F.col("rows") > least).drop("rows"))
    others = keys.where(F.col("rows") <= least).drop("rows")
    return rows.join(common, on).unionByName(rows.join(common, on, "left_anti").join(others, on))


def _stretch_places(texts: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, names = _WordHashes(), ["anchor", "stretch", "row", "start", "windows"]
        for batch in in_slices(batches, SLICE_ROWS):
            rows, waiting, size = batch.column("row").to_numpy(), [], 0
            for at, text in enumerate(column_bytes(batch, "text"), 1):
                waiting.append(text.split())
                size += len(text)
                if size >= SLICE_BYTES or at == len(rows):
                    anchor, stretch, number, start, count = find_stretches(waiting, length, known)
                    own = rows[at - len(waiting) : at][number]
                    yield pa.RecordBatch.from_arrays(
                        [*map(pa.array, (anchor, stretch, own, start.astype(np.int32), count.astype(np.int32)))], names
                    )
                    waiting, size = [], 0

    return texts.select("row", "text").mapInArrow(run, "anchor long, stretch long, row long, start int, windows int")


def _with_findings(
    texts: DataFrame, findings: DataFrame, use: Callable[[pa.RecordBatch, list[pa.Table]], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``use`` to batches of stored texts and the findings about each of their rows.

    Findings are written in one file for each part of the table, which the task that reads the part opens.
    """
    path = work_dir(texts.sparkSession, "findings")
    filed = findings.withColumn("part", F.shiftright("row", 33)).repartition("part").sortWithinPartitions("part", "row")
    filed.write.partitionBy("part").parquet(path)
    root, empty = qualified(texts.sparkSession, path), findings.limit(0).toArrow()

    def of_part(part: int) -> pa.Table:
        files, base = open_filesystem(root)
        found = files.get_file_info(pafs.FileSelector(f"{base}/part={part}", allow_not_found=True))
        tables = [pq.ParquetFile(files.open_input_file(f.path)).read() for f in found if f.path.endswith(".parquet")]
        return pa.concat_tables(tables).sort_by("row") if tables else empty

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, found, rows = None, empty, np.zeros(0, np.int64)
        for batch in in_slices(batches, SLICE_ROWS):
            own = []
            for row in batch.column("row").to_pylist():
                if row >> 33 != current:
                    current = row >> 33
                    found = of_part(current)
                    rows = found.column("row").to_numpy()
                first, last = np.searchsorted(rows, [row, row + 1])
                own.append(found.slice(first, last - first))
            yield use(batch, own)

    return texts.mapInArrow(run, schema)


def _count_by_automata(stretches: DataFrame, length: int) -> DataFrame:
    """Repeated windows of stretches, whose anchors are dealt into shards."""

    def repeated(shard: list[tuple[int, int, list[bytes], int]]) -> pa.RecordBatch:
        automaton = SuffixAutomaton()
        for _, _, words, times in shard:
            automaton.add(words, times)
        automaton.add_up()
        found = [automaton.repeated(words, length) for _, _, words, _ in shard]
        anchors, stretches, _, rows = zip(*shard)
        return pa.RecordBatch.from_pydict({"anchor": anchors, "stretch": stretches, "repeated": found, "rows": rows})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held = [], 0
        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("anchor", "stretch", "words", "times")]
            for anchor, stretch, text, times in zip(*columns):
                if held >= SHARD_WORDS and anchor != shard[-1][0]:
                    yield repeated(shard)
                    shard, held = [], 0
                shard.append((anchor, stretch, text.split(), times))
                held += len(shard[-1][2])
        if shard:
            yield repeated(shard)

    together = stretches.repartition("anchor").sortWithinPartitions("anchor")
    return together.mapInArrow(run, "anchor long, stretch long, repeated long, rows long")


def _count_by_window(stretches: DataFrame, length: int) -> DataFrame:
    """Repeated windows of stretches, by the digests of all windows."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, digests = [], [], []
            for row, text in enumerate(batch.column("words").to_pylist()):
                words = text.split()
                for place in range(len(words) - length + 1):
                    rows.append(row)
                    places.append(place)
                    digests.append(xxhash.xxh3_128_digest(b" ".join(words[place : place + length])))
            own = batch.select(["anchor", "stretch", "times"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*own.columns, pa.array(places, pa.int32()), pa.array(digests, pa.binary())], ["anchor", "stretch", "times", "place", "digest"]
            )

    windows = stored(stretches.mapInArrow(run, "anchor long, stretch long, times long, place int, digest binary"), "windows")
    often = windows.groupBy("digest").agg(F.count("*").alias("rows"), F.sum("times").alias("all")).where("all > 1").drop("all")
    bits = F.bit_or(F.expr("shiftleft(1L, place)"))
    of_stretch = _join_keys(windows, stored(often, "repeated-windows"), ["digest"]).groupBy("anchor", "stretch")
    return of_stretch.agg(bits.alias("repeated"), F.max("times").alias("rows"))


def _stretch_words(batch: pa.RecordBatch, findings: list[pa.Table], length: int) -> pa.RecordBatch:
    found = pa.concat_tables(findings).combine_chunks()
    words = []
    for text, own in zip(column_bytes(batch, "text"), findings):
        if own.num_rows:
            split = text.split()
            for start, windows in zip(own.column("start").to_pylist(), own.column("windows").to_pylist()):
                words.append(b" ".join(split[start : start + windows + length - 1]))
    columns = [found.column(name).combine_chunks() for name in ("anchor", "stretch", "times", "surroundings")]
    return pa.RecordBatch.from_arrays([*columns, pa.array(words, pa.binary())], ["anchor", "stretch", "times", "surroundings", "words"])


def _kept_words(batch: pa.RecordBatch, findings: list[pa.Table], length: int) -> pa.RecordBatch:
    counts, removed, kept = [], [], []
    for text, own in zip(column_bytes(batch, "text"), findings):
        words = text.split()
        edges = np.zeros(len(words) + 1, np.int64)
        bits = own.column("repeated").to_numpy()[:, None] >> np.arange(length - ANCHOR_WORDS + 1) & 1
        stretch, place = np.nonzero(bits)
        starts = own.column("start").to_numpy()[stretch] + place
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + length, -1)
        left = np.flatnonzero(edges.cumsum()[:-1] == 0)
        counts.append(len(words))
        removed.append(len(words) - len(left))
        kept.append(b" ".join([words[i] for i in left]))
    columns = [batch.column("id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_removed", "kept"])


def remove_repeats(docs: DataFrame, length: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each word covered by a window of ``length`` words that also starts elsewhere, in the same text or another.

    Returns one row per document: the id, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by one space. All
    occurrences go, and windows are judged on the input, not on what is left. Words are what ASCII white space separates.

    Null and empty texts have no words. Rows count one by one, also if they repeat ids or are equal. ``length`` must lie between 17
    and 77. An empty table gives an empty result. Other columns are not read.
    """
    if not ANCHOR_WORDS < length < ANCHOR_WORDS + 62:  # a stretch's windows are the bits of one number
        raise ValueError(f"length must be more than {ANCHOR_WORDS} and less than {ANCHOR_WORDS + 62}")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row"))
    texts = stored(texts, "texts")
    places = stored(_stretch_places(texts, length), "stretches")
    often = places.groupBy("anchor").agg(F.count("*").alias("rows")).where("rows > 1")
    places = stored(_join_keys(places, stored(often, "anchors"), ["anchor"]), "shared-anchors")
    different = places.groupBy("anchor", "stretch").agg(
        F.count("*").alias("times"), F.min(F.struct("row", "start", "windows")).alias("first")
    )
    different = stored(different.select("anchor", "stretch", "times", "first.*"), "different-stretches")
    surroundings = different.groupBy("anchor").agg(F.count("*").alias("surroundings"), F.count("*").alias("rows"))
    different = stored(_join_keys(different, stored(surroundings, "surroundings"), ["anchor"]), "surrounded")
    whole = F.expr("shiftleft(1L, windows) - 1").alias("repeated")
    alike = different.where("surroundings = 1").select("anchor", "stretch", whole, F.col("times").alias("rows"))
    with_words = stored(
        _with_findings(
            texts,
            different.where("surroundings > 1"),
            lambda batch, own: _stretch_words(batch, own, length),
            "anchor long, stretch long, times long, surroundings long, words binary",
        ),
        "stretch-words",
    )
    repeated = alike.union(_count_by_automata(with_words.where(F.col("surroundings") <= SURROUNDINGS), length))
    repeated = repeated.union(_count_by_window(with_words.where(F.col("surroundings") > SURROUNDINGS), length))
    repeated = stored(repeated.where("repeated != 0"), "repeated")
    found = _join_keys(places, repeated, ["anchor", "stretch"]).select("row", "start", "repeated")
    kind = docs.schema[id_col].dataType.simpleString()
    left = _with_findings(texts, found, lambda batch, own: _kept_words(batch, own, length), f"id {kind}, n_words long, n_removed long, kept string")
    return left.withColumnRenamed("id", id_col)
