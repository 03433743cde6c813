"""Byte-level BPE encoding inside Spark tasks, one encoder call per distinct word."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

BYTE_BPE_FILE = "byte_bpe_50k.json"

#: Entries a worker remembers before it starts afresh (about 80 MB).
MAX_WORDS = 400_000

# A word with the white space before it.
_CHUNK = re.compile(r"\s*\S+|\s+")

_encoders: dict[str, "WordEncoder"] = {}


def tokenizer_file(folder: str | None = None, name: str = BYTE_BPE_FILE) -> str:
    """Path of a tokenizer file; the folder defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _keys(text: str) -> list[str]:
    """Cut a text into words that encode on their own as they do inside it.

    The tokenizer never lets a token run from a character that is not white
    space into one that is, so any cut before a run of white space is safe.
    A key is a word after one space, or begins with a line feed it includes,
    or is a space and then the exact text of any other chunk.
    """
    words = text.split()
    gaps = len(text) - len("".join(words))
    if words and gaps == len(words) - 1 and not text[0].isspace() and not text[-1].isspace():
        keys = text.replace("\n", " \n").split(" ")  # every gap is a single character
        keys[0] = " " + keys[0]
        return keys
    return [c[1:] if c[0] == " " and not c[1:2].isspace() and len(c) > 1 else " " + c
            for c in _CHUNK.findall(text)]


def _text(key: str) -> str:
    return key[1:] if key[0] == " " else key if key[0] == "\n" else " " + key


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, remembering words.

    The string of a special token in a text becomes that token, as in a plain
    call of the library.
    """

    def __init__(self, path: str, max_words: int = MAX_WORDS):
        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.max_words = max_words
        self.known: dict[str, bytes] = {}
        # Byte-level vocabularies write each byte of a token as one character.
        self.n_bytes = np.zeros(self.vocabulary, np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.n_bytes[i] = len(token)

    def _learn(self, keys: list[str]) -> None:
        """Encode new words, many in one string, and cut the ids at word ends."""
        apart = [k for k in keys if k[0] == " " or k[-1].isspace()]
        for k, e in zip(apart, self.tokenizer.encode_batch_fast(
                [_text(k) for k in apart], add_special_tokens=False)):
            self.known[k] = np.array(e.ids, "<u4").tobytes()
        joined = [k for k in keys if k[0] != " " and not k[-1].isspace()]
        runs = [joined[i:i + 200] for i in range(0, len(joined), 200)]
        texts = [[_text(k) for k in run] for run in runs]
        for run, parts, e in zip(runs, texts, self.tokenizer.encode_batch_fast(
                ["".join(parts) for parts in texts], add_special_tokens=False)):
            ids = np.array(e.ids, "<u4")
            ends = np.cumsum([len(x.encode()) for x in parts])
            cuts = (4 * (np.searchsorted(np.cumsum(self.n_bytes[ids]), ends) + 1)).tolist()
            data, start = ids.tobytes(), 0
            for k, end in zip(run, cuts):
                self.known[k] = data[start:end]
                start = end

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, equal to encoding the whole text at once."""
        if len(self.known) > self.max_words:
            self.known.clear()
        known, keyed = self.known, [_keys(t) for t in texts]
        new = set().union(*keyed).difference(known)
        if new:
            self._learn(list(new))
        return [b"".join([known[k] for k in keys]) for keys in keyed]


def encoder(path: str) -> WordEncoder:
    """The worker process's encoder for a tokenizer file, loaded once."""
    if path not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def slices(texts: list, limit: int = 500_000):
    """Cut a list of texts into (start, end) runs of about ``limit`` characters."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= limit:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def portions(batches: Iterator[pa.RecordBatch],
             limit: int = 500_000) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut Arrow batches into runs of about ``limit`` bytes of ``text``.

    Yields the rows and their texts, "" for null. A task then holds a few MB of
    Python objects, whatever the batch size; a longer text comes alone.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
        part = np.cumsum(sizes.astype(np.int64)) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                rows = batch.slice(a, b - a)
                yield rows, [t or "" for t in rows.column("text").to_pylist()]
