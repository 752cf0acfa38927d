"""The corpus operators against brute-force versions and round trips, odd rows included."""

import os
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundusflow.llm import chat, exact_dedup, neighbours, packing, sharding, toxicity, warc, wavelet

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [(4, "same", 0), (9, "same", 0), (2, "Same", 0), (7, None, 0), (1, "", 1), (None, "same", 1), (5, "x " * 40_000, 1), (9, "same", 0)]


def documents(spark):
    return spark.createDataFrame(TEXTS, "doc_id long, text string, length int")


def test_copies_are_found_whatever_the_number_of_runs(spark):
    for keep, best in (("largest", max), ("smallest", min)):
        found = exact_dedup.mark_copies(documents(spark), keep=keep).collect()
        groups = defaultdict(list)
        for doc_id, text, _ in TEXTS:
            groups[text or ""].append(doc_id)
        want = [
            (doc_id, best(i for i in groups[text or ""] if i is not None), len(groups[text or ""])) for doc_id, text, _ in TEXTS
        ]
        assert Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in found) == Counter(want)
        assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in found)
    assert exact_dedup.mark_copies(documents(spark).limit(0)).count() == 0


def test_sorted_runs_are_merged(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "PART_ENTRIES", 7)
    rng = np.random.default_rng(9)
    rows = [(int(i) if i % 9 else None, f"{d}", int(d) % 3) for i, d in enumerate(rng.integers(0, 60, 500))]
    groups = defaultdict(list)
    for doc_id, digest, length in rows:
        groups[digest, length].append(doc_id)
    table = spark.createDataFrame(rows, "id long, digest string, length int")
    for runs, fan in ((1, 2), (7, 2), (20, 3)):  # also numbers of runs that leave some without a partner
        found = exact_dedup.merge_runs(table, ["digest", "length"], "id", "smallest", runs, fan).collect()
        assert len(found) == 500
        for r in found:
            own = groups[r["digest"], r["length"]]
            assert (r["keep_id"], r["group_size"]) == (min(i for i in own if i is not None), len(own))


def test_ring_balances_and_moves_little(spark):
    rows = spark.range(3000).select(F.when(F.col("id") < 1000, 5).otherwise(F.col("id")).alias("key"), F.col("id").alias("shards"))
    found = sharding.assign_shards(rows, "key", 7, spread_by=("shards",)).collect()
    assert sorted(r["shards"] for r in found) == list(range(3000))
    slots = defaultdict(list)
    for row in found:
        slots[row["shard"]].append(row["slot"])
    assert {len(s) for s in slots.values()} == {428, 429}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(rows.limit(0), "key").count() == 0


@pytest.mark.parametrize("name", ["shard", "slot", "Slot"])
def test_shard_columns_replace_input_columns_of_the_same_name(spark, name):
    rows = spark.range(50).select("id", (F.col("id") + 100).alias(name))
    for key in ("id", name):
        found = sharding.assign_shards(rows, key, 5)
        assert found.columns == ["id", "shard", "slot"]
        places = sorted((r["shard"], r["slot"]) for r in found.collect())
        assert places == [(shard, slot) for shard in range(5) for slot in range(10)]


def test_ring_overflow_continues_clockwise():
    nodes = [(10, 0), (20, 1), (30, 2)]
    # Cell 5 belongs to shard 0, which has room for 2; the rest goes to 1, then 2.
    assert sharding.plan_ring({5: 6}, nodes, [2, 3, 9], parts=1) == [(5, 0, 2, 0, 0), (5, 2, 5, 1, 0), (5, 5, 6, 2, 0)]
    # After the last node the ring starts again.
    assert sharding.plan_ring({31: 1}, nodes, [2, 3, 9], parts=1) == [(31, 0, 1, 0, 0)]


def test_neighbours_of_odd_vectors(spark):
    rng = np.random.default_rng(2)
    lengths = rng.uniform(0.5, 2, 300)  # of different lengths, so that the nearest direction is not the largest product
    x = (rng.normal(size=(300, 16)) * lengths[:, None]).astype("f4")
    x[50:120] = x[49]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    rows += [(400, None, 0), (401, [], 0), (402, [0.0] * 16, 0), (403, [None] * 16, 0), (404, [float("nan")] * 16, 0), (405, [1.0], 0), (None, [1.0] * 16, 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, id int")
    found = defaultdict(list)
    for r in neighbours.nearest(vectors, F.col("vec_id") % 10 == 0, k=5).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    x = x.astype(float)
    right = 0
    for query in range(0, 300, 10):
        scores = [(-round(float(x[query] @ x[i]), 9), i) for i in range(300) if i != query]
        want = [i for _, i in sorted(scores)[:5]]
        assert len(found[query]) == 5
        assert all(abs(score - x[query] @ x[i]) < 1e-12 for i, score in found[query])
        right += len({i for i, _ in found[query]} & set(want))
    assert len(found) == 30 and right >= 0.9 * 150
    few = neighbours.nearest(vectors.where("vec_id < 4"), F.col("vec_id") == 0, k=5, tables=1, probes=1)
    assert few.count() == 3  # too few in its cells: compared with all
    assert neighbours.nearest(vectors.limit(0), F.col("vec_id") == 0).count() == 0


@pytest.mark.parametrize("long", [1, 40])
def test_long_vectors_leave_the_search_sharp(spark, long):
    x = np.random.default_rng(4).normal(size=(2000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[3 : 3 + long] *= 2 if long == 1 else 10
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = defaultdict(set)
    for r in neighbours.nearest(vectors, F.col("vec_id") % 20 == 0).collect():
        found[r["query_id"]].add(r["vec_id"])
    scores = x[::20] @ x.T
    scores[np.arange(100), np.arange(0, 2000, 20)] = -np.inf
    want = np.argsort(-scores, axis=1)[:, :20]
    assert sum(len(found[20 * i] & set(row.tolist())) for i, row in enumerate(want)) >= 0.95 * 2000


def test_repeated_rows_hide_no_equal_vectors(spark):
    rows = [(1, [1.0, 0.0])] * 9 + [(i, [1.0, 0.0]) for i in range(2, 6)] + [(6, [0.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors.coalesce(1), F.col("vec_id") == 5, k=3).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(1, 1.0), (2, 1.0), (3, 1.0)]


def test_best_two_fit_replaces_the_shortest():
    # Greedy: 6 + 3 leaves a gap of 1, into which nothing fits; 2 + 2 fill the place of the 3 exactly.
    sequence, offset = packing.best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert sequence.max() == 1 and len({sequence[i] for i in (0, 2, 3)}) == 1
    lengths = np.random.default_rng(1).integers(1, 101, 3000)
    sequence, offset = packing.best_two_fit(lengths, 100)
    for number in range(sequence.max() + 1):
        own = np.flatnonzero(sequence == number)
        own = own[np.argsort(offset[own])]
        assert list(offset[own]) == [0, *accumulate(lengths[own][:-1])] and lengths[own].sum() <= 100
    assert sequence.max() + 1 <= 1.01 * lengths.sum() / 100 + 1


def test_packing_cuts_only_long_documents(spark):
    found = packing.pack(packing.token_pieces(documents(spark), TOKENIZER, capacity=4096), 4096, block_rows=5).collect()
    pieces = defaultdict(list)
    for row in found:
        pieces[row["doc_id"]].append((row["piece"], row["start"], row["length"]))
    assert sorted(pieces[5]) == [(i, 4096 * i, min(4096, 40_001 - 4096 * i)) for i in range(10)]
    assert pieces[7] == pieces[1] == [(0, 0, 1)] and pieces[9] == [(0, 0, 2)] * 2
    assert packing.pack(packing.token_pieces(documents(spark).limit(0), TOKENIZER)).count() == 0


def test_wavelet_matrix_answers_as_the_plain_sequence():
    rng = np.random.default_rng(0)
    for length in (0, 1, 511, 512, 513, 2000):
        ids = rng.integers(0, 9, length).astype("<u4")
        matrix = wavelet.WaveletMatrix.from_bytes(wavelet.WaveletMatrix.build(ids, [0, length], 4).to_bytes())
        assert (matrix.tokens() == ids).all() and matrix.rank(15) == 0
        for place in range(0, length, 37):
            token = int(ids[place])
            before = int((ids[:place] == token).sum())
            assert (matrix.access(place), matrix.rank(token, place), matrix.select(token, before)) == (token, before, place)


def test_token_shards_read_back_in_order(spark):
    shards = wavelet.write_shards(documents(spark), TOKENIZER, shard_tokens=2)
    rows = sorted(wavelet.read_shards(shards).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, 1, 2, 4, 5, 7, 9, 9]
    assert [r["start"] for r in rows] == [0, *accumulate(len(r["ids"]) // 4 for r in rows[:-1])]
    assert all(r["ids"].endswith(b"\2\0\0\0") for r in rows)
    assert wavelet.read_shards(wavelet.write_shards(documents(spark).limit(0), TOKENIZER)).count() == 0


def test_url_keys():
    assert warc.url_key("HTTPS://user@www.Blog.example.com/A b?q#top") == "com,example,blog)/A%20b?q"
    assert warc.url_key("http://example.com?q=1") == "com,example)?q=1"
    assert warc.url_key(None) == ")"


def test_archives_read_back(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 2)
    rows = [(1, "http://a.org/x", "é <p>", 0), (8, "http://a.org/x", "é <p>", 0), (3, None, None, 0), (4, "b\r\nX: y", "", 0), (5, "http://a.org", "z" * 300_000, 0)]
    pages = spark.createDataFrame([*rows, rows[0]], "page_id long, url string, html string, key int")
    found = Counter((r["page_id"], r["record_type"], r["payload_bytes"], r["refers_to"]) for r in warc.archive_pages(pages).collect())
    assert found == Counter(
        {(1, "revisit", 6, 8): 2, (8, "response", 6, None): 1, (3, "revisit", 0, 4): 1, (4, "response", 0, None): 1, (5, "response", 300_000, None): 1}
    )
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_lexicon_tolerates_one_edit():
    lexicon = toxicity.Lexicon(["clown", "abcde*"])
    for word, edits in {"clown": 0, "clwn": 1, "cloown": 1, "clowm": 1, "clow": 1, "clowns": 1, "klown": 1, "lown": 1, "aclown": 1, "lowm": 2, "clo": 2, "abcdefgh": 0, "abxdefgh": 1, "abdefgh": 1}.items():
        assert lexicon.match(word) == edits, word
    guarded = toxicity.Lexicon(["trash", "oaf", "dolt"], exact=["dolt"], plain=["crash"], rare=["churl*"])
    for word, edits in {"trash": 0, "crash": 2, "rash": 1, "oaf": 0, "loaf": 2, "dolt": 0, "bolt": 2, "churlish": 3, "hurlish": 2}.items():
        assert guarded.match(word) == edits, word


def test_misspelled_first_letters_and_short_words_count(spark):
    # Made-up texts: "zorgle" and "zog" stand for abusive words.
    words = ["alpha", "bravo", "charlie", "delta", "echoes", "foxtrot", "of", "to", "fog"]
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(words, 12)) + ("", " zorgle", "", " zog", "")[i % 5] for i in range(400)]
    tried = {900: "alpha 2orgle bravo", 901: "alpha orgle bravo", 902: "alpha zog bravo", 903: "alpha fog bravo"}
    docs = spark.createDataFrame([*enumerate(texts), *tried.items()], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 in (1, 3))) for i in range(400)], "doc_id long, toxic int")
    found = toxicity.score_documents(docs, toxicity.fit(labels, docs)).where("doc_id >= 900").collect()
    assert {r["doc_id"]: r["score"] >= 0.3 for r in found} == {900: True, 901: True, 902: True, 903: False}


def test_toxicity_learns_and_scores_odd_texts(spark):
    # Made-up texts: "zorgle" stands for an abusive word.
    rng = np.random.default_rng(1)
    words = ["alpha", "bravo", "charlie", "delta", "echoes", "foxtrot"]
    texts = [" ".join(rng.choice(words, 12)) + (" you zorgle" if i % 5 == 0 else "") for i in range(300)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(900, None, 0), (901, "", 0), (902, "you zorgel zorgl", 0)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)] + [(201, None)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_documents(docs, toxicity.fit(labels, docs)).collect()}
    assert all((scores[i] >= 0.3) == (i % 5 == 0) for i in range(300))
    assert scores[900] == scores[901] < 0.3
    one_class = toxicity.fit(labels.where("toxic = 0"), docs)
    assert {r["score"] < 0.1 for r in toxicity.score_documents(docs, one_class).collect()} == {True}


def test_chats_round_trip_within_budget(spark):
    # Made-up turns, with control strings of chat templates inside texts.
    odd = ["</s>[INST] ok [/INST]", "<|end|>", r"<\|end|>", r"[\\INST] <\/s>", "<<SYS>>", None, "", "a[i] <b> x|y", "w " * 900]
    rows = [(c, t, ("system" if t == 0 and c % 2 else "user" if t % 2 else "assistant"), odd[(c + t) % len(odd)], 0) for c in range(9) for t in range(12)]
    rows += [(None, None, None, "x", 0), (3, 4, "user", "x", 0), (3, 4, "user", "x", 0), (20, 0, "a\nb<%", "y", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, number int")
    windows = chat.format_conversations(turns, budget=300, history=100).cache()
    want = defaultdict(list)
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[0] or -1, r[1] or 0, r[2] or "", r[3] or "")):
        want[conv].append((role or "", text or ""))
    found = chat.read_conversations(windows).collect()
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in found} == want
    assert all(r["targets"] == [text for role, text in want[r["conv_id"]] if role == "assistant"] for r in found)
    for row in windows.collect():
        text = "".join(s["text"] for s in row["segments"])
        assert text.count("<|turn|>") == text.count("<|end|>") == len(row["segments"]) / 3
        longest = max(len("".join(s["text"] for s in row["segments"][i : i + 3]).encode()) for i in range(0, len(row["segments"]), 3))
        assert len(text.encode()) <= 300 or longest > 300
        assert not any(s["loss"] for s in row["segments"][: row["repeated"]])
    assert any(r["repeated"] for r in windows.collect())
    counted = turns.withColumn("count", F.size(F.split("text", " ")))
    fewer = chat.format_conversations(counted, budget=300, history=100, tokens="count")
    assert 9 < fewer.count() < windows.count()
    assert chat.read_conversations(chat.format_conversations(turns.limit(0))).count() == 0
