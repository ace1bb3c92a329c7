"""SentencePiece encoding and decoding of whole texts.

Encoding merges the neighbouring pieces of best score until none can merge.
The result of any prefix ends in exactly one last token, so instead of merging,
each prefix's last token is stored: of all vocabulary pieces that end at a
position (found by an automaton that reads backwards) it is the one that stays
apart from the last token of the prefix before it.  Whether two tokens stay
apart is a property of the pair, decided once by merging just the two and
remembered.  Walking back from the end recovers the tokens.  The time is linear
in the text.

No piece of the supported models crosses from a letter to a following space
mark, so texts are cut there and the pieces of each word are remembered.  New
words are read in sorted order, where each shares most of its prefixes, and
their last tokens, with the word before.
"""

from __future__ import annotations

import gc
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motocat.llm.words import utf8

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
NEVER = float("-inf")
# Words in each of two generations; those met again outlive a change.
REMEMBERED_WORDS = 1 << 16
REMEMBERED_PAIRS = 1 << 20
LONGEST_REMEMBERED = 64
# Characters whose words are held at once.
CHARACTERS_AT_ONCE = 1 << 21


def _words(text: str) -> list[str]:
    """The words of a text, each without the space mark that it starts with."""
    if not text:
        return []
    if "  " not in text and SPACE not in text and text[0] != " " and text[-1] != " ":
        return text.split(" ")
    return [word[1:] for word in WORD.findall(SPACE + text.replace(" ", SPACE))]


class PieceTable:
    """Vocabulary of a byte-fallback BPE model, and its prefix tables."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        vocabulary = SentencePieceProcessor(model_proto=model)
        size = vocabulary.get_piece_size()
        self.byte_ids = [0] * 256
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        for i in range(size):
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
            elif not vocabulary.is_unknown(i) and not vocabulary.is_control(i):
                self.ids[piece] = i
                self.scores[piece] = vocabulary.get_score(i)
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("pieces that hold a space mark after a letter are not supported")
        # Read from a piece's end: for each character what may stand before it, and the piece that starts here.
        self.endings: dict[str, list] = {}
        for piece in self.ids:
            before = self.endings
            for char in reversed(piece):
                node = before.setdefault(char, [{}, None])
                before = node[0]
            node[1] = piece
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}
        self.older_words: dict[str, bytes] = {}
        self.id_bytes = {piece: np.int32(i).tobytes() for piece, i in self.ids.items()}

    def _merged(self, text: str) -> list[str]:
        """Merge the best-scored neighbours, leftmost first, until none can merge."""
        parts, score = list(text), self.scores.get
        scores = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > NEVER:
            i = scores.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i:
                scores[i - 1] = score(parts[i - 1] + parts[i], NEVER)
            if i < len(scores):
                scores[i] = score(parts[i] + parts[i + 1], NEVER)
        return parts

    def _apart(self, left: str, right: str) -> bool:
        """Whether both tokens survive side by side; an empty left asks for ``right`` alone."""
        if len(self.pairs) >= REMEMBERED_PAIRS:
            self.pairs.clear()
        apart = self.pairs[left, right] = self._merged(left + right) == [t for t in (left, right) if t]
        return apart

    def _extend(self, last: list[str], text: str) -> None:
        """Append the last tokens of the prefixes of ``text`` that ``last`` does not have yet."""
        known, endings = self.pairs.get, self.endings
        for end in range(len(last), len(text) + 1):
            start, found = end - 1, []
            node = endings.get(text[start])
            while node and start:
                node = node[0].get(text[start - 1])
                if node:
                    start -= 1
                    if node[1]:
                        found.append((last[start], node[1]))
            for pair in reversed(found):
                apart = known(pair)
                if self._apart(*pair) if apart is None else apart:
                    last.append(pair[1])
                    break
            else:  # no longer piece ends here, so the character stands alone
                last.append(text[end - 1])

    def _learn(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids of new words, four bytes each; words come without their first space mark."""
        ids, before, last, id_of = {}, "", [""], self.id_bytes
        for name in sorted(words):
            word = SPACE + name
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:]
            self._extend(last, word)
            tokens, at = [], len(word)
            while at:
                token = last[at]
                at -= len(token)
                tokens.append(id_of.get(token) or self._spell(token))
            tokens.reverse()
            ids[name] = b"".join(tokens)
            before = word
        return ids

    def _spell(self, char: str) -> bytes:
        """Ids of the UTF-8 bytes of a character outside the vocabulary."""
        return np.array([self.byte_ids[b] for b in char.encode()], np.int32).tobytes()

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        some, size = [], 0
        for text in texts:
            some.append(_words(text))
            size += len(text)
            if size >= CHARACTERS_AT_ONCE:
                yield from self._encode_words(some)
                some, size = [], 0
        yield from self._encode_words(some)

    def _encode_words(self, texts: list[list[str]]) -> Iterator[np.ndarray]:
        words = set().union(*texts)
        if len(self.words) >= REMEMBERED_WORDS:
            self.words, self.older_words = {}, self.words
        unknown = words - self.words.keys()
        again = unknown & self.older_words.keys()
        self.words |= {word: self.older_words[word] for word in again}
        # Reading words makes many small objects and no cycles; looking for some would take half of the time.
        collecting = gc.isenabled()
        gc.disable()
        try:
            self.words |= self._learn(unknown - again)
        finally:
            if collecting:
                gc.enable()
        for text in texts:
            yield np.frombuffer(b"".join(map(self.words.__getitem__, text)), np.int32)
        for word in words:
            if len(word) > LONGEST_REMEMBERED:
                del self.words[word]


@lru_cache(maxsize=2)
def _table(model: bytes) -> PieceTable:
    return PieceTable(model)


@lru_cache(maxsize=2)
def _spelling(model: bytes) -> pa.Array:
    """What each token id stands for, in UTF-8 bytes."""
    from sentencepiece import SentencePieceProcessor
    vocabulary = SentencePieceProcessor(model_proto=model)

    def spell(i: int) -> bytes:
        piece = vocabulary.id_to_piece(i)
        if vocabulary.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        if vocabulary.is_control(i):
            return b""
        return (" ⁇ " if vocabulary.is_unknown(i) else piece.replace(SPACE, " ")).encode()
    return pa.array([spell(i) for i in range(vocabulary.get_piece_size())], pa.binary())


def read_model(path: str) -> bytes:
    """A model file's bytes, which travel to the tasks; the file need not exist there."""
    with open(path, "rb") as file:
        return file.read()


def _encoded(texts: pa.Array, model: bytes) -> pa.ListArray:
    each = list(_table(model).encode(t.decode("utf-8", "replace") for t in utf8(texts)))
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, each)]), pa.int32()),
                                    pa.array(np.concatenate(each) if each else [], pa.int32()))


def _decoded(lists: pa.ListArray, model: bytes) -> pa.Array:
    tokens = pa.ListArray.from_arrays(lists.offsets, _spelling(model).take(lists.values))
    texts = pc.binary_join(tokens, b"")
    try:
        texts = texts.fill_null(b"").cast(pa.string())
    except pa.ArrowInvalid:
        texts = pa.array([(t or b"").decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())
    # Encoding puts one space first.
    return pc.if_else(pc.starts_with(texts, " "), pc.utf8_slice_codeunits(texts, 1), texts)


IDS = T.ArrayType(T.IntegerType())


def encode(text: Column, model: bytes) -> Column:
    """Token ids of each whole text, without begin or end ids; null and empty texts have none."""
    @F.arrow_udf(IDS)
    def of(texts: pa.Array) -> pa.Array:
        return _encoded(texts, model)
    return of(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text of each list of token ids; a null list gives an empty text.

    Bytes that form no character, which encoding never produces, become U+FFFD.
    """
    @F.arrow_udf(T.StringType())
    def of(lists: pa.Array) -> pa.Array:
        return _decoded(lists, model)
    return of(ids)


def encode_and_decode(text: Column, model: bytes) -> Column:
    """Struct of each text's ``ids`` and the text ``decoded`` from them, in one pass.

    ``decode(encode(text))`` beside ``encode(text)`` would encode twice, or hold
    two Python workers for each task.
    """
    @F.arrow_udf(T.StructType([T.StructField("ids", IDS), T.StructField("decoded", T.StringType())]))
    def of(texts: pa.Array) -> pa.Array:
        ids = _encoded(texts, model)
        return pa.StructArray.from_arrays([ids, _decoded(ids, model)], ["ids", "decoded"])
    return of(text)
