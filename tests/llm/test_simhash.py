import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fundusflow.llm import simhash


def brute_groups(values, bits):
    """Component of each value, named by its smallest index."""
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if ((a ^ b) & (2**64 - 1)).bit_count() <= bits and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \n", "One", "one TWO", "a b c d e É f", "x\x1cy z\x0bw a a a a a", "w " * 3000])
def test_fingerprint_is_the_majority_vote(text):
    assert simhash.fingerprint(text.encode()) & (2**64 - 1) == plain_fingerprint(text)


@pytest.mark.parametrize("bits, pairwise, largest", [(1, 3, 8), (2, 3, 50_000), (2, 3, 8)])
def test_links_connect_what_brute_force_connects(spark, monkeypatch, bits, pairwise, largest):
    monkeypatch.setattr(simhash, "PAIRWISE", pairwise)
    monkeypatch.setattr(simhash, "LARGEST_CELL", largest)
    rng = np.random.default_rng(5)
    values = {0, 2**64 - 1, 2**63}
    for centre in [int(x) for x in rng.integers(0, 2**63, 12)]:
        for _ in range(14):  # walk away from the centre by up to three bits at a time
            centre ^= sum({1 << int(b) for b in rng.integers(0, 64, rng.integers(1, 4))})
            values.add(centre)
    values = sorted(v - 2**64 if v >> 63 else v for v in values)
    edges = simhash.links(spark.createDataFrame([(v,) for v in values], "fp long"), bits)
    found = {r["node"]: r["label"] for r in simhash.components(edges).collect()}
    want = brute_groups(values, bits)
    assert [values.index(found.get(v, v)) for v in values] == want


@pytest.mark.parametrize("bits", [1, 2])
def test_large_cells_are_linked_across_tasks(spark, monkeypatch, bits):
    monkeypatch.setattr(simhash, "LARGEST_CELL", 3)
    # One bit in each 4-bit segment, so that moving it changes no bit count; base ^ 0x2 is one bit from two of them.
    base = 0x1111111111111111
    values = sorted({base, base ^ 0x3, base ^ 0x5, base ^ 0x9, base ^ 0x2, base ^ 0x30, base ^ 0x50})
    edges = simhash.links(spark.createDataFrame([(v,) for v in values], "fp long"), bits)
    found = {r["node"]: r["label"] for r in simhash.components(edges).collect()}
    assert [values.index(found.get(v, v)) for v in values] == brute_groups(values, bits)


@pytest.mark.parametrize("bits", [1, 2])
def test_exploded_cells_are_not_sent_to_every_task(spark, bits):
    values = spark.range(200).select(F.xxhash64("id").alias("fp"))
    plan = simhash.links(values, bits)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_links_and_labels_are_not_sent_to_every_task(spark, monkeypatch):
    joins, stored = [], simhash.stored

    def noted(df, name):
        joins.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, name)

    monkeypatch.setattr(simhash, "stored", noted)
    docs = spark.createDataFrame([(1, "a b c"), (2, "a b c"), (3, "x y z")], "doc_id long, text string")
    noted(simhash.near_duplicates(docs), "grouped")
    assert any("SortMergeJoin" in plan for plan in joins)
    assert not any("Broadcast" in plan for plan in joins)


def test_odd_rows(spark):
    rows = [(5, None, 1), (3, "", 1), (9, " ", 1), (None, "a b c", 2), (7, "A b\nc", 2), (7, "A b\nc", 2), (1, "x y z w", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp int")
    found = sorted((r["doc_id"] or 0, r["component_id"]) for r in simhash.near_duplicates(docs).collect())
    assert found == [(0, 7), (1, 1), (3, 3), (5, 3), (7, 7), (7, 7), (9, 3)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
