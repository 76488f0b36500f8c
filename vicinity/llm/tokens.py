"""Token ids of many texts at once: each distinct word of a batch is encoded once."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words of these characters keep their form under Unicode composition; others go through the tokenizer whole.
SIMPLE_WORD = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
#: How the tokenizer file cuts lower-case words of those characters, and the line ends put between them.
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9\n]+|\n")
MOST_KEPT = 600_000
SLICE_BYTES = 4_000_000


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The texts in slices of at most ``most`` bytes, or of one longer text; null becomes empty."""
    texts = pc.fill_null(texts, "")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + most, side="right")))
        yield texts[at:upto]
        at = upto


def distinct_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words between ASCII white space, each word's place among them in order, and where each text ends.

    White space at either end of a text gives an empty word.
    """
    split = pc.ascii_split_whitespace(texts)
    coded = split.flatten().dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64), np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(rest)}


class WordEncoder:
    """Encodes words with a word-level BPE tokenizer file, whose ids do not depend on the white space around a word."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.letters = _byte_letters()
        self.words: dict[str, bytes] = {"": b""}
        self.pieces: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            spelled = piece.encode().decode("latin-1").translate(self.letters)
            ids = self.pieces[piece] = np.array([t.id for t in self.tokenizer.model.tokenize(spelled)], self.dtype).tobytes()
        return ids

    def _learn(self, words: list[str]) -> None:
        if len(self.words) + len(words) > MOST_KEPT:
            self.words = {"": b""}
        if len(self.pieces) > MOST_KEPT:
            self.pieces = {}
        simple = [w for w in words if SIMPLE_WORD.fullmatch(w) and "<|" not in w]
        found: list[bytes] = []
        at = 0
        for piece in PIECES.findall("\n".join(simple).lower() + "\n" * bool(simple)):
            if piece == "\n":
                self.words[simple[at]] = b"".join(found)
                found, at = [], at + 1
            else:
                found.append(self._piece(piece))
        other = [w for w in words if w not in self.words]
        for word, coded in zip(other, self.tokenizer.encode_batch(other, add_special_tokens=False), strict=True):
            self.words[word] = np.array(coded.ids, self.dtype).tobytes()

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[np.ndarray]:
        """The ids of each text (null: empty), then ``end_id``."""
        for part in text_slices(texts):
            yield from self._encode(part, end_id)

    def _encode(self, texts: pa.Array, end_id: int) -> list[np.ndarray]:
        words, codes, ends = distinct_words(texts)
        new = [w for w in words if w not in self.words]
        if len(self.words) + len(new) > MOST_KEPT:
            new = words
        self._learn([w for w in new if w])
        ids = [*[self.words[w] for w in words], np.array([end_id], self.dtype).tobytes()]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // self.dtype().itemsize
        starts = np.cumsum(lengths) - lengths
        codes = np.insert(codes, ends, len(words))
        taken = lengths[codes]
        before = np.cumsum(taken) - taken
        flat = np.frombuffer(b"".join(ids), self.dtype)[np.repeat(starts[codes] - before, taken) + np.arange(taken.sum())]
        last = ends + np.arange(len(ends))
        return np.split(flat, (before + taken)[last][:-1])


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this Python worker, which keeps the words it has met for later tasks."""
    return WordEncoder(tokenizer_file)
