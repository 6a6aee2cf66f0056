"""Token pieces against the plain tokenizer, text by text. All texts are made up for the tests."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from itemflow.llm.packing import pack_documents
from itemflow.llm.text import chunks
from itemflow.llm.tokenize import TextEncoder, read_tokenizer

ODD = [
    None, "", " ", "  a", "a  b", "a \n b", "a b c", "  x", "it's 's  don't ", "a  b  c", "　 こ 　d",
    "<|endoftext|>", "a <|endoftext|> b  c", "x<|endoftext|", "|>", "a\x1c b \x1fc", "1 23  456 !?  ??", "\t a\r\n  b ", "\u0085 q \u0085",
    "café été \U0001f600 \U0001f600", "a" * 5000, " b" * 700, "<|endoftext|> " * 3,
]


def mixed(seed: int) -> list[str]:
    rng = random.Random(seed)
    bits = [" ", "  ", "\n", " ", "a", "word", "'s", "12", "é", " ", ".", "<|endoftext|>", "\t", "“q”", "\x1d"]
    return ["".join(rng.choices(bits, k=rng.randint(1, 40))) for _ in range(400)]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer())


def test_pieces_hold_the_ids_of_the_plain_tokenizer(spark, tokenizer):
    texts, length = ODD + mixed(1) + ODD, 64
    rows = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3), read_tokenizer(), length)
    found, room = {}, {}
    for r in rows.collect():
        found.setdefault(r.doc_id, []).append((r.piece, r.start, r.length, r.ids_crc32))
        room.setdefault(r.sequence_id, []).append((r.offset, r.length))
    total = 0
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted(found[i])
        assert [p[0] for p in pieces] == list(range(len(pieces))) and len(pieces) == -(-len(ids) // length), text
        assert [p[1] for p in pieces] == [0, *np.cumsum([p[2] for p in pieces])[:-1]]
        assert all(p[2] == length for p in pieces[1:])
        assert all(crc == zlib.crc32(ids[start : start + size].tobytes()) for _, start, size, crc in pieces), text
        total += len(ids)
    for parts in room.values():
        assert [offset for offset, _ in sorted(parts)] == [0, *np.cumsum([size for _, size in sorted(parts)])[:-1]]
    assert len(room) <= total // length + 2


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id int, text string"), read_tokenizer()).count() == 0


def test_words_beside_any_signs_keep_their_ids(tokenizer):
    rng = random.Random(3)
    bits = ["a", "Word", " ", "  ", "\n", "\n\n", "\r\n", "\t", "'", "'s", "'ll", "''", "12", "é", "e\u0301", ".", ",", "(", "_", "\u00b2",
            "<|endoftext|>", "\u65e5\u672c", "\u3000", "\u00a0", "\x0b", "\x1d", "\x7f", "\x00"]
    texts = ["".join(rng.choices(bits, k=rng.randint(1, 30))) for _ in range(5000)]
    encoder = TextEncoder(read_tokenizer())
    (_, _, chunk), = chunks(pa.array(texts))
    ids, counts = encoder.encode(chunk)
    expected = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected


def test_a_word_is_encoded_once_whatever_follows_it():
    encoder = TextEncoder(read_tokenizer())
    words, signs = ["dam", "lock", "quay", "weir"], [".", ",", ";", "!", ")", ".\n", "\n"]
    (_, _, chunk), = chunks(pa.array([f"so {word}{sign}{word}" for word in words for sign in signs]))
    encoder.encode(chunk)
    # The first word, each other word with and without a space before it, five signs and the line feed.
    assert len(encoder.places) == 1 + 2 * len(words) + 6
