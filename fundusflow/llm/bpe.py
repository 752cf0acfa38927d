"""Byte-pair encoding of whole texts by forced boundaries, and decoding.

Some byte pairs never occur inside any vocabulary token. Between two such bytes every encoding has
a token boundary, so the text can be cut there, each fragment encoded by itself, and the results
joined. Fragments repeat far more often than texts do, so each worker encodes a fragment once and
looks it up from then on.

The cuts are derived from the vocabulary:

* A pair of ASCII bytes is a cut if no token contains it and the library encodes the two characters
  together exactly as it encodes them one by one (which excludes pairs whose sides share a word end).
* White space is a cut on both sides: these tokenizers drop it, and no token contains it.
* No other cut is made beside a non-ASCII byte, as normalisation may join it with its neighbour.

Most new fragments are plain words. They take a short way through the same merges, many in one call; all
others go through the tokenizer itself.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fundusflow.llm.common import column_bytes
from fundusflow.operators.arrow_rows import in_slices

WORD_END = "</w>"
WHITE_SPACE = b" \t\n\r\x0b\x0c"
#: Fragments that a worker remembers; beyond that it starts afresh.
REMEMBERED = 250_000


def _byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the code points from
    256 on, in ascending order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordEncoder:
    """Byte-pair encoding of plain Latin words, many at a time.

    The merges are applied to the lower-cased word's bytes with a zero byte for the word's end, in order of the merged
    bytes' rank. This gives the tokenizer's own result because every token, encoded alone, is itself: whenever two
    parts add up to a token's bytes, they are the two that the token was merged from.
    """

    PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")

    def __init__(self, merges: list, vocabulary: dict[str, int]):
        alphabet = _byte_alphabet()

        def as_bytes(token: str) -> bytes:
            return bytes(alphabet[c] for c in token.removesuffix(WORD_END)) + b"\0" * token.endswith(WORD_END)

        merged = ["".join(pair.split(" ") if isinstance(pair, str) else pair) for pair in merges]
        order = [*alphabet, *(c + WORD_END for c in alphabet), *merged]
        ranks: dict[bytes, int] = {}
        for token in order:
            ranks.setdefault(as_bytes(token), len(ranks))
        self.ids = np.zeros(len(ranks), "<u4")
        self.last = np.zeros(len(ranks), bool)
        for token in reversed(order):
            rank = ranks[as_bytes(token)]
            self.ids[rank], self.last[rank] = vocabulary[token], token.endswith(WORD_END)
        self.coding = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Each word's ids, as little-endian unsigned 32-bit integers. Words are UTF-8."""
        ranks = np.array(self.coding.encode_ordinary(b"\0".join([*words, b""]).decode().lower()))
        ends = (4 * np.flatnonzero(self.last[ranks]) + 4).tolist()
        ids = self.ids[ranks].tobytes()
        return [ids[start:end] for start, end in zip([0, *ends], ends, strict=False)]


class FragmentEncoder:
    """Encodes texts as the given tokenizer does (without special tokens added), by fragments."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self._library([" a "]) != self._library(["a"]) or self._library([" \n"]) != [[]]:
            raise ValueError("forced boundaries are cut for tokenizers that drop white space")
        self.visible = np.ones(256, bool)
        self.visible[list(WHITE_SPACE)] = False
        #: Whether a fragment begins with the second byte of a pair.
        self.begin = (self._certain_cuts() | ~self.visible[:, None]) & self.visible
        self.known: dict[bytes, bytes] = {}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.words = WordEncoder(json.loads(tokenizer_json)["model"]["merges"], vocabulary)
        self.tokens = [""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.tokens[number] = token

    def _library(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _certain_cuts(self) -> np.ndarray:
        alphabet = _byte_alphabet()
        inside = np.zeros((256, 256), bool)
        for token in self.tokenizer.get_vocab(with_added_tokens=False):
            codes = [alphabet.get(c, 32) for c in token.removesuffix(WORD_END)]
            inside[codes[:-1], codes[1:]] = True
        for special in self.tokenizer.get_added_tokens_decoder().values():
            codes = list(special.content.encode())
            inside[codes[:-1], codes[1:]] = True
        cut = np.zeros((256, 256), bool)
        visible = range(33, 127)
        alone = dict(zip(visible, self._library([chr(c) for c in visible]), strict=True))
        pairs = [(a, b) for a in visible for b in visible if not inside[a, b]]
        for (a, b), ids in zip(pairs, self._library([chr(a) + chr(b) for a, b in pairs]), strict=True):
            cut[a, b] = ids == alone[a] + alone[b]
        return cut

    def fragments(self, texts: list[bytes]) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """UTF-8 texts cut at white space and between every certain pair, and how many fragments end with each text."""
        codes = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
        begins = np.zeros(len(codes), bool)
        self.begin.ravel().take(codes[:-1].astype(np.uint16) * 256 + codes[1:], out=begins[1:], mode="clip")
        ends = np.searchsorted(np.flatnonzero(begins), np.cumsum([len(text) + 1 for text in texts]))
        used = np.flatnonzero(self.visible.take(codes))
        codes, begins = codes.take(used), begins.take(used)
        offsets = np.append(np.flatnonzero(begins), len(codes))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(codes)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers), ends

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each text (UTF-8), as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        fragments, ends = self.fragments(texts)
        if not len(fragments):
            return [np.zeros(0, "<u4") for _ in texts]
        # Each distinct fragment is looked up once; its ids are then laid out wherever it stands.
        distinct = fragments.dictionary_encode()
        found = self._encoded(distinct.dictionary.to_numpy(zero_copy_only=False).tolist())
        _, offsets, ids = pa.array(found, pa.large_binary()).take(distinct.indices).buffers()
        places = np.frombuffer(offsets, np.int64)[np.concatenate([[0], ends])] // 4
        return np.split(np.frombuffer(ids, "<u4", places[-1]), places[1:-1])

    def _encoded(self, fragments: list[bytes]) -> list[bytes]:
        """The ids of distinct fragments."""
        found = list(map(self.known.get, fragments))
        if missing := [at for at, ids in enumerate(found) if ids is None]:
            words, others = [], []
            for at in missing:
                fragment = fragments[at]
                plain = fragment.isalpha() or self.words.PLAIN.fullmatch(fragment.decode())
                (words if plain else others).append(fragment)
            if words:
                self.known.update(zip(words, self.words.encode(words), strict=True))
            for fragment, ids in zip(others, self._library([f.decode() for f in others]), strict=True):
                self.known[fragment] = struct.pack(f"<{len(ids)}I", *ids)
            for at in missing:
                found[at] = self.known[fragments[at]]
        return found

    def decode(self, ids: np.ndarray) -> str:
        """The text that the tokenizer gives for ids, special tokens included."""
        if self.tokenizer.decoder is None:
            return " ".join(map(self.tokens.__getitem__, ids.tolist()))
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> FragmentEncoder:
    """One encoder for each tokenizer and worker process."""
    return FragmentEncoder(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON, read once where the job starts; its size is that of a vocabulary."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns the id column, ``ids array<int>`` and ``decoded string``, one row per input row. A null or
    blank text has no ids and decodes to an empty text. Repeated rows are encoded each; other columns
    are not read. A text that contains a special token's string gets that token, as in the library.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = encoder(vocabulary.value)
        for batch in in_slices(batches, 500):
            found = worker.encode(column_bytes(batch, "text"))
            offsets = np.concatenate([[0], np.cumsum([len(ids) for ids in found])]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found).astype(np.int32)))
            decoded = pa.array([worker.decode(x) for x in found], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, decoded], ["id", "ids", "decoded"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encoded, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_col)
