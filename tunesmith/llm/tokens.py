"""Token ids of whole texts from a public tokenizer file, many texts at a time.

Most words of a corpus are common ones. A text is cut at white space, which
the tokenizer drops and never joins across, each distinct word is encoded once
by the ``tokenizers`` library, and the ids are put together by array lookups.
The result equals encoding every text whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from tunesmith.llm.text import LOWER, NOT_SPACE, byte_set, ragged, text_slices, word_hashes

#: A worker forgets the words it has seen when it knows so many (about 30 bytes each).
MOST_WORDS = 5_000_000

_LETTER = byte_set((ord("a"), ord("z")))
_STOP = byte_set((ord("."), ord(".")), (ord(","), ord(",")))
#: First bytes of the UTF-8 form of combining accents, which join the letter before them.
_ACCENT = byte_set((0xCC, 0xCD))


class WordEncoder:
    """Encodes slices of texts; remembers the ids of the words it has met.

    Words are remembered by a 64-bit hash. Among five million known words, a
    new one is mistaken for another about once in 10^12 times.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core already
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # Special tokens that are matched in their own case: their first two bytes in lower case, and the longest one's length.
        self.special: dict[bytes, int] = {}
        for token in self.tokenizer.get_added_tokens_decoder().values():
            if not token.normalized:
                name = token.content.encode()
                start = name[:2].lower()
                self.special[start] = max(self.special.get(start, 0), len(name))
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # in order; first and count say where a word's ids are
        self.first, self.count, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.uint32)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        count = np.fromiter(map(len, found), np.int32, len(found))
        first = len(self.ids) + np.cumsum(count) - count
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.hashes = np.insert(self.hashes, at, hashes[order])
        self.first, self.count = np.insert(self.first, at, first[order]), np.insert(self.count, at, count[order])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(count.sum()))])

    def find(self, words: pa.StringArray) -> np.ndarray:
        """The place of each word among the known ones, after learning the new ones."""
        ends = np.frombuffer(words.buffers()[1], np.int32)[:len(words) + 1]
        hashes = word_hashes(np.frombuffer(words.buffers()[2], np.uint8), ends[:-1], ends[1:])
        if len(self.hashes) + len(words) > MOST_WORDS:
            self.forget()
        at = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(words), bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == hashes[inside]
        if known.all():
            return at
        new = np.flatnonzero(~known)
        self.learn(hashes[new], words.take(pa.array(new)).to_pylist())
        return np.searchsorted(self.hashes, hashes)

    def lower(self, data: np.ndarray) -> np.ndarray:
        """The bytes in lower case, which leaves fewer distinct words; the tokenizer ignores case but in special tokens.

        What begins like one stays as it is, so that "<|END|>" does not become a token "<|end|>".
        """
        low = LOWER[data]
        for start, length in self.special.items():
            begins = low[:len(low) - len(start) + 1] == start[0]
            for k in range(1, len(start)):
                begins &= low[k:len(low) - len(start) + 1 + k] == start[k]
            at = np.flatnonzero(begins)
            own = ragged(at, np.minimum(length, len(data) - at))
            low[own] = data[own]
        return low

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows of a slice in one array, and each row's first position in it (one more at the end)."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        if not _ACCENT[data].any():
            data = self.lower(data)
        # A piece is a word with the white space after it; a comma or full stop after a letter is a piece of its own.
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (NOT_SPACE[data[1:]] & ~NOT_SPACE[data[:-1]]) | (_STOP[data[1:]] & _LETTER[data[:-1]])
        cut[offsets] = True
        bounds = np.flatnonzero(cut)
        pieces = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)),
                                             pa.py_buffer(np.ascontiguousarray(data))).dictionary_encode()
        word = self.find(pieces.dictionary)[pieces.indices.to_numpy()]
        count = self.count[word]
        ends = np.concatenate([[0], np.cumsum(count, dtype=np.int64)])
        return self.ids[ragged(self.first[word], count)], ends[np.searchsorted(bounds, offsets)]


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file."""
    return WordEncoder(tokenizer_file)


def encoded_slices(batches: Iterator[pa.RecordBatch],
                   tokenizer_file: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with their token ids and each row's first position among them."""
    words = encoder(tokenizer_file)
    for rows, data, offsets in text_slices(batches):
        yield rows, *words.encode(data, offsets)
