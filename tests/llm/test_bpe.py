import os
import random

import pytest
from tokenizers import Tokenizer

from fundusflow.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def encoder():
    return bpe.FragmentEncoder(bpe.read_tokenizer(PATH))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def check(encoder, library, texts):
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    got = [ids.tolist() for ids in encoder.encode([t.encode() for t in texts])]
    assert [x for x in zip(texts, got, want, strict=True) if x[1] != x[2]] == []


def test_every_token_encodes_to_itself(encoder, library):
    # The short way for plain words relies on this.
    wrong = []
    for token, number in library.get_vocab(with_added_tokens=False).items():
        ids = library.model.tokenize(token.removesuffix("</w>")) if token.endswith("</w>") else None
        if ids is not None and [t.id for t in ids] != [number]:
            wrong.append(token)
    assert wrong == []


def test_random_texts_encode_as_in_the_library(encoder, library):
    rng = random.Random(3)
    # Made-up pieces that meet in awkward ways: contractions, marks, special tokens, other scripts, odd spaces.
    pieces = ["'s", "'", "s", "t", "re", "A", "É", "é", "é", "́", "ß", "İ", "Σ", "ς", "K", "中", "한", "ᄒ", "ᅡ", " ", "\n", " ",
              "\x1c", "\x85", "\x00", "1", "२", "~", ",", "!", "...", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "|>", "</w>", "😀", "‍", "ing", "th"]
    check(encoder, library, ["".join(rng.choices(pieces, k=rng.randint(0, 16))) for _ in range(30_000)])


def test_random_words_encode_as_in_the_library(encoder, library):
    rng = random.Random(4)
    vocabulary = [t.removesuffix("</w>") for t in library.get_vocab() if t.removesuffix("</w>").isascii()]
    words = ["".join(rng.choices(vocabulary, k=rng.randint(1, 5))) for _ in range(50_000)]
    words += ["".join(rng.choices("etaoinshrdlucmfwypvbgkqjxzéèüßñ", k=rng.randint(1, 25))) for _ in range(50_000)]
    check(encoder, library, words)


def test_documents_and_odd_rows(spark, library):
    rows = [(1, None, 0), (2, "", 0), (None, "It's  a TEST.", 0), (2, "é " * 50_000, 1), (2, "é " * 50_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    found = bpe.encode_documents(docs, PATH).collect()
    key = lambda row: (row[0] or 0, row[1] or "")
    for row, (doc_id, text, _) in zip(sorted(found, key=lambda r: (r[0] or 0, len(r[1]))), sorted(rows, key=key), strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (row["doc_id"], row["ids"]) == (doc_id, ids)
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(docs.limit(0), PATH).count() == 0


def test_fragments_are_remembered_within_a_bound(encoder, library, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 10)
    check(encoder, library, [f"word{i} other" for i in range(50)])
    check(encoder, library, ["again", "word1 other"])


def test_a_repeated_fragment_is_looked_up_once(encoder, library, monkeypatch):
    looked_up = []
    encoded = encoder._encoded
    monkeypatch.setattr(encoder, "_encoded", lambda fragments: looked_up.extend(fragments) or encoded(fragments))
    check(encoder, library, ["one word, one word\n" * 50, "", " \t", "word"])
    assert sorted(looked_up) == [b",", b"one", b"word"]
