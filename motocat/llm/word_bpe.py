"""Token ids of whole texts for byte-pair vocabularies that drop white space.

Much of a corpus is said more than once, so texts are not encoded one by one.
A rolling hash over the last few bytes cuts each text into chunks, in the same
places wherever the same passage stands, and a chunk met before, in whatever
document, is not encoded again.

A cut may part a word, and the two halves encode differently from the whole.  At
white space the encodings of the parts and of the whole agree exactly, because
no token, character composition or pattern of the vocabulary reaches across it.
Each chunk therefore keeps the ids of what lies between its first and its last
white space, and its two ragged ends as text.  Joins are repaired by encoding the
ends that meet there again, through as many chunks as it takes to reach white
space on both sides.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motocat.llm.words import WHITE_SPACE, utf8

# A cut depends on this many bytes before it (a power of two).
ROLLING_BYTES = 16
# Mean bytes of a chunk (a power of two).
CHUNK_BYTES = 512
# Bytes of a text that are cut at once.
CUT_AT_ONCE = 1 << 20
# Chunks and words in each of two generations; those met again outlive a change.
REMEMBERED_CHUNKS = 1 << 14
REMEMBERED_WORDS = 1 << 18
LONGEST_REMEMBERED = 1 << 12
# Bytes of text that are encoded together.
BYTES_AT_ONCE = 1 << 21

# Marks that end many words.
MARKS = ".,;:!?"

IDS = T.ArrayType(T.IntegerType())
_BYTE_HASHES = np.random.default_rng(0).integers(0, 1 << 63, 256, np.uint64)


class Recent(dict):
    """A dictionary that forgets what was not asked for lately; only ``recall`` changes generations."""

    def __init__(self, size: int):
        super().__init__()
        self.size = size
        self.older: dict = {}

    def recall(self, keys: set) -> set:
        """Make the known ones of ``keys`` readable and return the others."""
        if len(self) >= self.size:
            self.older = {key: value for key, value in self.items() if len(key) <= LONGEST_REMEMBERED}
            self.clear()
        unknown = keys - self.keys()
        again = unknown & self.older.keys()
        self.update((key, self.older[key]) for key in again)
        return unknown - again


def cut_places(text: bytes) -> list[int]:
    """Where chunks end: after every run of ``ROLLING_BYTES`` bytes whose hash ends in zeros."""
    places = []
    for start in range(0, len(text), CUT_AT_ONCE):
        before = max(0, start - ROLLING_BYTES + 1)
        rolled = _BYTE_HASHES[np.frombuffer(text[before:start + CUT_AT_ONCE], np.uint8)]
        width = 1
        while width < ROLLING_BYTES and len(rolled) > width:
            rolled = rolled[width:] + rolled[:-width] * np.uint64(pow(0x9E3779B97F4A7C15, width, 1 << 64))
            width *= 2
        if width == ROLLING_BYTES:
            hits = np.flatnonzero(rolled >> np.uint64(64 - CHUNK_BYTES.bit_length() + 1) == 0)
            places += (hits + before + ROLLING_BYTES).tolist()
    return places


def cut_chunks(text: bytes) -> list[bytes]:
    places = [0, *cut_places(text), len(text)]
    return [text[start:end] for start, end in zip(places, places[1:]) if start < end]


def split_chunk(chunk: bytes) -> tuple[bytes, list[bytes] | None, bytes]:
    """(head, words, tail): the text before the first white space, the words up to the last one, the text after it.

    Without white space everything is head, and the words are None.
    """
    words = chunk.split()
    if len(words) == 1 and len(words[0]) == len(chunk):
        return chunk, None, b""
    head = words.pop(0) if words and chunk[0] not in WHITE_SPACE else b""
    tail = words.pop() if words and chunk[-1] not in WHITE_SPACE else b""
    return head, words, tail


class WordEncoder:
    """Encodes texts through the chunks and words that it remembers."""

    def __init__(self, definition: str):
        # Spark runs a task for each core already; the library reads this when it first encodes.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunks, self.words = Recent(REMEMBERED_CHUNKS), Recent(REMEMBERED_WORDS)
        sample = self.tokenizer.normalizer.normalize_str(ascii_letters + MARKS)
        parts = [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(sample)]
        self.marks_stand_apart = parts == [ascii_letters.lower(), MARKS]
        self.token_bytes = [array("i", [i]).tobytes() for i in range(self.tokenizer.get_vocab_size())]

    def _merged(self, part: bytes) -> bytes:
        return b"".join([self.token_bytes[token.id] for token in self.tokenizer.model.tokenize(part.decode())])

    def _learn(self, words: set[bytes]) -> None:
        """Make the ids of all ``words`` readable, four bytes each."""
        new, plain = self.words.recall(words), []
        # ASCII letters, then perhaps marks, only need lower case before they merge.
        for word in new if self.marks_stand_apart else ():
            letters = word.rstrip(MARKS.encode())
            if letters.isalpha():
                marks = word[len(letters):]
                self.words[word] = self._merged(letters.lower()) + (self._merged(marks) if marks else b"")
                plain.append(word)
        others = list(new.difference(plain))
        texts = [word.decode("utf-8", "replace") for word in others]
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        self.words.update((word, array("i", encoding.ids).tobytes()) for word, encoding in zip(others, encodings))

    def encode(self, texts: Iterable[bytes]) -> Iterator[np.ndarray]:
        """The ids of each whole text."""
        some, size = [], 0
        for text in texts:
            some.append(cut_chunks(text))
            size += len(text)
            if size >= BYTES_AT_ONCE:
                yield from self._encode_chunks(some)
                some, size = [], 0
        yield from self._encode_chunks(some)

    def _encode_chunks(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        new = {chunk: split_chunk(chunk) for chunk in self.chunks.recall(set().union(*texts))}
        self._learn(set().union(*(words for _, words, _ in new.values() if words)))
        ids_of = self.words.__getitem__
        for chunk, (head, words, tail) in new.items():
            self.chunks[chunk] = head, None if words is None else b"".join(map(ids_of, words)), tail
        joined = [self._repair_joins(chunks) for chunks in texts]
        self._learn({part for parts in joined for part in parts[::2]} - {b""})
        for parts in joined:
            parts[::2] = [self.words[part] if part else part for part in parts[::2]]
        return [np.frombuffer(b"".join(parts), np.int32) for parts in joined]

    def _repair_joins(self, chunks: list[bytes]) -> list[bytes]:
        """Texts to encode again, each followed by the ids that stand up to the next one."""
        parts, ragged = [], []
        for chunk in chunks:
            head, ids, tail = self.chunks[chunk]
            ragged.append(head)
            if ids is not None:
                parts += [b"".join(ragged), ids]
                ragged = [tail]
        return [*parts, b"".join(ragged)]


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


@lru_cache(maxsize=2)
def _spelling(definition: str) -> pa.Array:
    """What each token id stands for."""
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(definition)
    if tokenizer.decoder is not None:
        raise ValueError("vocabularies with a decoder of their own are not supported")
    return pa.array([tokenizer.id_to_token(i) for i in range(max(tokenizer.get_vocab().values()) + 1)], pa.string())


def read_definition(path: str) -> str:
    """A tokenizer file's content, which travels to the tasks; the file need not exist there."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _encoded(texts: Iterable[bytes], definition: str) -> pa.ListArray:
    each = list(_encoder(definition).encode(texts))
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, each)]), pa.int32()),
                                    pa.array(np.concatenate(each) if each else [], pa.int32()))


def _decoded(lists: pa.ListArray, definition: str) -> pa.Array:
    tokens = pa.ListArray.from_arrays(lists.offsets, _spelling(definition).take(lists.values))
    return pc.binary_join(tokens, " ").fill_null("")


def encode(text: Column, definition: str) -> Column:
    """Token ids of each whole text, without special tokens around it; null and empty texts have none.

    Special tokens that a text spells out are read as such, as the vocabulary says.
    """
    @F.arrow_udf(IDS)
    def of(texts: pa.Array) -> pa.Array:
        return _encoded(utf8(texts), definition)
    return of(text)


def decode(ids: Column, definition: str) -> Column:
    """The tokens of each list of ids, joined by one space; a null list gives an empty text."""
    @F.arrow_udf(T.StringType())
    def of(lists: pa.Array) -> pa.Array:
        return _decoded(lists, definition)
    return of(ids)


def encode_and_decode(text: Column, definition: str) -> Column:
    """Struct of each text's ``ids`` and the text ``decoded`` from them, in one pass."""
    @F.arrow_udf(T.StructType([T.StructField("ids", IDS), T.StructField("decoded", T.StringType())]))
    def of(texts: pa.Array) -> pa.Array:
        ids = _encoded(utf8(texts), definition)
        return pa.StructArray.from_arrays([ids, _decoded(ids, definition)], ["ids", "decoded"])
    return of(text)
