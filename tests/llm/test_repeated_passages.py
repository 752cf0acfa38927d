"""Shared passages against a plain count of all windows, on small made-up texts."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from fundusflow.llm import queries, repeated_passages

LENGTH = 35


def texts():
    rng = np.random.default_rng(11)
    words = [f"w{i}" for i in range(500)]
    passages = [" ".join(rng.choice(words, n)) for n in (20, 34, 35, 36, 60, 200)]
    found = []
    for i in range(120):
        own = [" ".join(rng.choice(words, rng.integers(0, 60))) for _ in range(3)]
        found.append(f" {own[0]}\n{passages[i % 6]}\t{own[1]} {passages[i * i % 5]} {own[2]}")
    found += [found[7]] * 40 + [passages[4]] * 2  # copies
    found += ["a " * 35, "b " * 36, "a " * 34, "c d " * 100, None, "", " \n", "one word \x1f x", passages[1], " ".join(words)]
    return [(i if i % 50 else 0, text, i) for i, text in enumerate(found)]


def plain(table):
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text, _ in table]
    windows = Counter(tuple(s[i : i + LENGTH]) for s in split for i in range(len(s) - LENGTH + 1))
    for (doc_id, _, _), words in zip(table, split):
        gone = {i + j for i in range(len(words) - LENGTH + 1) if windows[tuple(words[i : i + LENGTH])] > 1 for j in range(LENGTH)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        yield doc_id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()


@pytest.mark.parametrize("surroundings, shard_words", [(1000, 500), (3, 50_000)])
def test_shared_passages_equal_a_plain_count(spark, tmp_path, monkeypatch, surroundings, shard_words):
    monkeypatch.setattr(repeated_passages, "SURROUNDINGS", surroundings)
    monkeypatch.setattr(repeated_passages, "SHARD_WORDS", shard_words)
    table = spark.createDataFrame(texts(), "doc_id long, text string, row int")
    table.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(map(tuple, queries.remove_repeated_passages(spark, str(tmp_path)).collect()))
    assert found == sorted(plain(texts()))
    assert 0 < sum(row[2] for row in found) < sum(row[1] for row in found)


def test_no_texts(spark):
    assert repeated_passages.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_automaton_counts_every_sequence():
    rng = np.random.default_rng(3)
    stretches = [([bytes([c]) for c in rng.integers(65, 68, 30)], int(rng.integers(1, 3))) for _ in range(20)]
    automaton = repeated_passages.SuffixAutomaton()
    for words, times in stretches:
        automaton.add(words, times)
    automaton.add_up()
    for length in (1, 4, 6, 9):
        counts = Counter()
        for words, times in stretches:
            for i in range(30 - length + 1):
                counts[tuple(words[i : i + length])] += times
        for words, _ in stretches:
            want = sum(1 << i for i in range(30 - length + 1) if counts[tuple(words[i : i + length])] > 1)
            assert automaton.repeated(words, length) == want
