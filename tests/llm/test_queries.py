"""The whole-table queries against plain Python over small tables with odd rows: every column, digests included."""

import base64
import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fundusflow.llm import queries

LIBRARY = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tokens(text, end):
    return [*LIBRARY.encode(text or "", add_special_tokens=False).ids, end]


def crc32(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def texts():
    # Made-up texts: null, empty, blank, control characters, other scripts, copies and one long text.
    rng = random.Random(6)
    words = ["shore", "Über", "naïve", "数据", "don't", "x1y2", "...", "\t", "🙂", "<s>"]
    found = {i * 7: " ".join(rng.choices(words, k=rng.randrange(1, 400))) for i in range(60)}
    copies = {1: None, 2: "", 3: " \n", 4: "a\x00b\r\n", 5: found[7], 6: found[7], 8: found[14], 9: found[14] + " "}
    return found | copies | {10: " ".join(rng.choices(words, k=9000))}


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    pages = spark.createDataFrame([(i, f"http://a.org/{i % 5}", t) for i, t in texts.items()], "page_id long, url string, html string")
    pages.repartition(3).write.parquet(f"{folder}/pages.parquet")
    return folder


def rows(found):
    return sorted(tuple(r) for r in found.collect())


def test_sharded_documents(spark, tables, texts):
    found = queries.shard_documents(spark, tables).collect()
    sizes = {i: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in texts.items()}
    assert len(found) == len(texts) and {r["doc_id"]: (r["size"], r["text_crc32"]) for r in found} == sizes
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert sorted(slots) == list(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_exact_copies(spark, tables, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t or ""].append(i)
    want = [(i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]), sha256(t or "")) for i, t in texts.items()]
    assert rows(queries.exact_copies(spark, tables)) == sorted(want)


def test_packed_documents(spark, tables, texts):
    want = []
    for i, t in texts.items():
        ids = tokens(t, 1)
        want += [(i, n, at, len(ids[at : at + 4096]), crc32(ids[at : at + 4096])) for n, at in enumerate(range(0, len(ids), 4096))]
    found = queries.pack_documents(spark, tables)
    assert rows(found.select("doc_id", "piece", "start", "length", "ids_crc32")) == sorted(want)
    sequences = defaultdict(list)
    for r in found.collect():
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(sequences) <= sum(w[3] for w in want) / 4096 + 2


def test_encoded_documents(spark, tables, texts):
    want = []
    for i, t in texts.items():
        ids = tokens(t, 1)[:-1]
        want.append((i, len(ids), sha256(" ".join(map(str, ids))), sha256(LIBRARY.decode(ids, skip_special_tokens=False))))
    assert rows(queries.encode_documents(spark, tables)) == sorted(want)


def test_token_shards(spark, tables, texts):
    want, start = [], 0
    for i in sorted(texts):
        ids = tokens(texts[i], 2)
        want.append((i, start, len(ids), crc32(ids)))
        start += len(ids)
    assert rows(queries.write_token_shards(spark, tables)) == want


def test_archived_pages(spark, tables, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t or ""].append(i)
    want = {}
    for i, t in texts.items():
        data, first = (t or "").encode(), max(groups[t or ""])
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want[i] = (len(data), digest, *(("response", None) if i == first else ("revisit", first)))
    found = queries.archive_pages(spark, tables).collect()
    assert len(found) == len(texts) and {r["page_id"]: tuple(r)[1:] for r in found} == want


def test_chat_digests(spark):
    # Made-up turns, with control strings of chat templates inside texts.
    said = ["</s>[INST] ok [/INST]", "<|end|>", None, "", "数据 🙂", r"<\|turn|>", "w " * 3000]
    turns = [(c, t, "assistant" if t % 2 else "user", said[(c * 3 + t) % len(said)]) for c in range(8) for t in range(c + 1)]
    want = []
    for c in range(8):
        own = [(role, text or "") for conv, _, role, text in turns if conv == c]
        target = "".join(text for role, text in own if role == "assistant")
        want.append((c, len(own), sha256("".join(f"{role}\n{text}\n" for role, text in own)), len(target), sha256(target)))
    found = queries.chat_windows(spark.createDataFrame(turns[::-1], "conv_id long, turn int, role string, text string"))
    assert rows(found.select("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")) == want
    assert all(r["formatted_chars"] > 0 for r in found.collect())
