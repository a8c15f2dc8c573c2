"""Turning texts into token ids inside Spark tasks."""

from __future__ import annotations

import os
import string
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHED_WORDS = 500_000  # bound on a worker's memory, not on what is encoded
CACHED_BYTES = 12_000_000  # of the encoder's words and their ids, without what Python adds to each


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# Byte-level vocabularies write each byte as a character: itself if printable in Latin-1, else one from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_CHARACTERS = {b: 0x100 + k for k, b in enumerate(b for b in range(0x100) if b not in _PRINTABLE)}


ENDINGS = string.punctuation.replace(">", "")  # special tokens end with >


def _is_plain(word: str) -> bool:
    """Only letters that are composed already and whose lower case doesn't depend on their neighbours."""
    return word.isalpha() and max(word) < "\u0130"


def _ends_in_letter(stem: str) -> bool:
    """Whether a word still ends in a letter, not in a mark of its own, once the tokenizer has composed and lowered it."""
    return stem[-1:].isalpha() and (stem[-1] < "\u0130" or unicodedata.normalize("NFC", stem[-1].lower())[-1].isalpha())


class TextEncoder:
    """Encodes Arrow string arrays with a tokenizer file of the ``tokenizers`` library.

    Where the tokenizer treats white space as a mere separator, a text's ids are
    those of its words one after the other. Each distinct word is then encoded
    once per worker and looked up afterwards, which is many times faster on
    natural text and gives the same ids. Other tokenizers encode whole texts.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[str, bytes] = {}
        self.cached_bytes = 0
        mark = self._ids("\0")
        self.mark = mark[0] if len(mark) == 1 else None
        probe = ["Ab", "c,", "it's", "9", ".x", "<|", "é"]
        self.by_word = self._ids(" ".join(probe)) == self._ids("\n\t".join(probe)) == [i for w in probe for i in self._ids(w)]
        # Plain words can skip normalising and splitting where those only lower the case and map bytes to characters.
        self.plain = all(self._plain_ids(w) == self._ids(w) for w in ("Ab", "THE", "qxz", "internationally", "Élan", "ÑANDÚ", "straße", "ēka"))

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _plain_ids(self, word: str) -> list[int]:
        word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return [t.id for t in self.tokenizer.model.tokenize(word)]

    def _learn(self, words: list[str]) -> None:
        """Encode words not seen before, those that aren't plain in one call with a NUL word between them."""
        if self.plain:
            other = []
            for w in words:
                if _is_plain(w):
                    self.words[w] = array("I", self._plain_ids(w)).tobytes()
                else:
                    other.append(w)
            words = other
        if self.mark is not None:
            ids = np.asarray(self.tokenizer.encode_batch_fast([" \0 ".join(words)], add_special_tokens=False)[0].ids, dtype="<u4")
            cuts = np.flatnonzero(ids == self.mark)
            if len(cuts) == len(words) - 1:
                edges = [-1, *cuts.tolist(), len(ids)]
                self.words.update((w, ids[a + 1 : b].tobytes()) for w, a, b in zip(words, edges, edges[1:]))
                return
        self.words.update((w, np.asarray(self._ids(w), dtype="<u4").tobytes()) for w in words)

    def _learn_new(self, words: list[str]) -> None:
        # A run of punctuation that ends a word is split from the letters before it.
        stems = {w: w.rstrip(ENDINGS) for w in words}
        split = {w: s for w, s in stems.items() if s != w and _ends_in_letter(s)}
        parts = {split.get(w, w) for w in words} | {w[len(s) :] for w, s in split.items()}
        if new := [p for p in parts if p not in self.words]:
            self._learn(new)
        self.words.update((w, self.words[s] + self.words[w[len(s) :]]) for w, s in split.items())

    def forget(self) -> None:
        """Give the memory of all words back, as a worker that waits for its next task keeps it otherwise."""
        self.words, self.cached_bytes = {}, 0
        pa.default_memory_pool().release_unused()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts in a row (uint32), and the offset at which each text starts, plus the end."""
        texts = pc.fill_null(texts, "")
        if not self.by_word:
            each = [np.asarray(e.ids, dtype="<u4") for e in self.tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)]
            return np.concatenate([np.empty(0, "<u4"), *each]), np.cumsum([0, *map(len, each)])
        lists = pc.ascii_split_whitespace(texts)
        coded = lists.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self.cached_bytes > CACHED_BYTES:
            self.forget()
        if new := [w for w in words if w not in self.words]:
            self._learn_new(new)
            self.cached_bytes += sum(len(w) + len(self.words[w]) for w in new)
        ids = [self.words[w] for w in words]
        flat = np.frombuffer(b"".join(ids), dtype="<u4")
        size = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        first = np.cumsum(size) - size
        at = coded.indices.to_numpy(zero_copy_only=False)
        sizes = size[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        where = np.repeat(first[at] - ends[:-1], sizes) + np.arange(ends[-1])
        offsets = lists.offsets.to_numpy()
        return flat[where], ends[offsets - offsets[0]]

    def encode_documents(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, with ``end_id`` after each text."""
        ids, offsets = self.encode(texts)
        return np.insert(ids, offsets[1:], end_id).astype("<u4"), offsets + np.arange(len(offsets))


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per file and worker process."""
    return TextEncoder(path)


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 8_000_000):
    """The batch in runs of rows whose texts hold about ``most_bytes`` together, and at least one row each."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    group = np.cumsum(sizes) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
