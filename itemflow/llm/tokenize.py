"""Token ids of many texts at once, with the ids of words that come back kept at hand.

The byte-level tokenizer starts a new piece at every space before a visible
character and wherever letters, digits and signs meet, and joins nothing across
pieces. So texts may be cut there, and each distinct part of a chunk is looked
up or encoded just once. A part that is a single word goes straight to the
tokenizer's model, as there is nothing left to split.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from itemflow.llm.text import Texts

# Parts and ids kept by a worker before it starts afresh.
MAX_PARTS = 750_000
MAX_IDS = 1 << 24

# Bytes after a space at which a text may be cut: neither white space nor the first byte of a wide one.
VISIBLE = np.ones(256, bool)
VISIBLE[:33] = False
VISIBLE[[0xC2, 0xE1, 0xE2, 0xE3]] = False

# Kinds of ASCII bytes: 1 letters, 2 digits, 3 signs, 4 the apostrophe, 5 space and line feed; 0 is any other byte.
KIND = np.zeros(256, np.uint8)
KIND[33:127] = 3
KIND[48:58] = 2
KIND[65:91] = KIND[97:123] = 1
KIND[39] = 4
KIND[[10, 32]] = 5

# Whether a piece always ends between two kinds. An apostrophe may begin a piece such as 's.
ENDS = np.zeros((6, 6), bool)
ENDS[1:5, 1:] = ~np.eye(5, dtype=bool)[:4]
ENDS[3, 4] = ENDS[4, 1:4] = False

# How the byte-level alphabet writes a space.
SPACE = "\u0120"


def read_tokenizer(path: str | None = None) -> str:
    """The JSON text of a tokenizer file; by default of that in the folder that ``TOKENIZER_DIR`` names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


class TextEncoder:
    """Encodes texts just as the tokenizer does one by one, added tokens in them included."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.added = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added_words = any(token.strip().isalpha() for token in self.added)
        self._forget()

    def _forget(self) -> None:
        self.places: dict[bytes, int] = {}
        self.begins, self.sizes = np.zeros(1024, np.int64), np.zeros(1024, np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def _encode_parts(self, parts: list[bytes]) -> list[list[int]]:
        """The ids of each part."""
        # For bytes, only A-Z and a-z are letters.
        words = [not self.added_words and part.removeprefix(b" ").isalpha() for part in parts]
        others = [part.decode() for part, word in zip(parts, words, strict=True) if not word]
        found = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        return [
            [token.id for token in self.model.tokenize(part.decode().replace(" ", SPACE))] if word else next(found).ids
            for part, word in zip(parts, words, strict=True)
        ]

    def _look_up(self, parts: list[bytes]) -> np.ndarray:
        """The place of each part in the tables, where new ones are added."""
        fresh = [part for part in parts if part not in self.places]
        encoded = self._encode_parts(fresh)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        first, end = len(self.places), self.used + int(sizes.sum())
        self.places.update(zip(fresh, range(first, first + len(fresh)), strict=True))
        while len(self.sizes) < len(self.places):
            self.begins, self.sizes = (np.concatenate((x, np.zeros_like(x))) for x in (self.begins, self.sizes))
        while len(self.ids) < end:
            self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
        self.sizes[first : len(self.places)] = sizes
        self.begins[first : len(self.places)] = self.used + np.cumsum(sizes) - sizes
        self.ids[self.used : end] = np.fromiter(chain.from_iterable(encoded), np.uint32, end - self.used)
        self.used = end
        return np.fromiter(map(self.places.__getitem__, parts), np.int64, len(parts))

    def _cuts(self, texts: Texts) -> np.ndarray:
        """Where parts begin. A text that holds an added token stays whole."""
        data, offsets = texts.data, texts.offsets
        cuts = np.zeros(len(data) + 1, bool)
        cuts[: len(data) - 1] = (data[:-1] == 32) & VISIBLE[data[1:]]
        kinds = KIND[data]
        seen = (kinds > 0) & (kinds < 5)
        cuts[1 : len(data)] |= ENDS[kinds[:-1], kinds[1:]]
        # A line feed alone between visible characters is a piece of its own.
        cuts[2 : len(data)] |= seen[:-2] & (data[1:-1] == 10) & seen[2:]
        body = data.tobytes()
        for token in self.added:
            at = body.find(token)
            while at >= 0:
                text = int(np.searchsorted(offsets, at, side="right"))
                cuts[offsets[text - 1] : offsets[text]] = False
                at = body.find(token, int(offsets[text]))
        cuts[offsets] = True
        return np.flatnonzero(cuts[:-1])

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the number of ids of each."""
        if not len(texts.data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        if len(self.places) > MAX_PARTS or self.used > MAX_IDS:
            self._forget()
        starts = self._cuts(texts)
        bounds = np.append(starts, len(texts.data))
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(texts.data))]
        parts = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).dictionary_encode()
        place = self._look_up(parts.dictionary.to_numpy(zero_copy_only=False).tolist())[parts.indices.to_numpy()]
        sizes = self.sizes[place]
        total = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.begins[place] - (total - sizes), sizes) + np.arange(total[-1])]
        ends = np.concatenate(([0], total))[np.searchsorted(starts, texts.offsets)]
        return ids, np.diff(ends)


_workers: dict[int, TextEncoder] = {}


def worker_encoder(definition: str) -> TextEncoder:
    """This worker process's encoder for a tokenizer's definition, made once."""
    key = hash(definition)
    if key not in _workers:
        _workers[key] = TextEncoder(definition)
    return _workers[key]
