"""Token ids of whole texts, by the ``tokenizers`` library, with a memo of words.

A byte-pair tokenizer first cuts a text into words and never merges across a cut. So a text can
be cut at places where the tokenizer always cuts too, and a piece seen before needs no second
encoding. The ids are exactly those of encoding the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa

from tarmac.llm.words import text_bytes

#: A comma or full stop that doesn't follow a letter or digit may belong to a longer run of marks.
_MARK_RUN = re.compile(r"[\W_][,.]")


def _split_marks(text: str) -> str:
    """A zero character before every comma and full stop, if they all follow a letter or digit."""
    return text if _MARK_RUN.search(text) else text.replace(",", "\0,").replace(".", "\0.")


def _word_pieces(text: str) -> list[str]:
    """Pieces for vocabularies with word ends, which drop white space."""
    if "\0" in text:
        return text.split(" ")
    return _split_marks(text).replace("\n", "\0").replace(" ", "\0").split("\0")


#: Bytes that surely begin a character other than white space; some leading bytes may begin either.
_SOLID = np.zeros(256, bool)
_SOLID[33:127] = _SOLID[0xC3:0xE1] = _SOLID[0xE4:0xF5] = True
#: ASCII letters and digits.
_ALNUM = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
#: Words of Latin letters, up to U+024F, with or without a space before them.
_LATIN_WORD = re.compile(r" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+").fullmatch
#: The letter by which byte-level vocabularies write each byte that isn't a visible Latin-1 character.
_BYTE_LETTERS = {b: chr(256 + i) for i, b in enumerate((*range(33), *range(127, 161), 173))}


def _byte_cuts(data: np.ndarray, bounds: np.ndarray, solid: np.ndarray = _SOLID) -> np.ndarray:
    """Where pieces start in texts that lie one after another between ``bounds``, and where the last one ends.

    Cuts lie before a space that a word follows, around such a line break, and before a comma or full
    stop after a letter or digit: there byte-level tokenizers always cut too. ``solid`` marks the bytes
    that words begin with.
    """
    before_word = np.zeros(len(data) + 1, bool)
    before_word[:-1] = solid[data]
    before_word[bounds] = False  # the next text's first character
    cut = np.zeros(len(data) + 1, bool)
    cut[:-1] = (data == 32) & before_word[1:]
    line = np.flatnonzero((data == 10) & before_word[1:])
    cut[line] = cut[line + 1] = True
    mark = np.flatnonzero((data == 44) | (data == 46))
    mark = mark[mark >= 2]
    last, lead = data[mark - 1], data[mark - 2]
    # Two-byte characters from U+00C0 to U+023F are letters, but for the signs of multiplication and division.
    latin = (last >= 0x80) & (lead >= 0xC3) & (lead <= 0xC8) & ~((lead == 0xC3) & ((last == 0x97) | (last == 0xB7)))
    cut[mark[_ALNUM[last] | latin]] = True
    cut[bounds] = True
    return np.flatnonzero(cut)


class _Numbers(dict):
    """Numbers pieces in the order they first appear, and lists those not yet encoded."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self[piece] = n = len(self)
        self.new.append(piece)
        return n

    def take_new(self) -> list[str]:
        new, self.new = self.new, []
        return new


class Encoder:
    """Encodes texts inside a task with one tokenizer file whose vocabulary ignores white space.

    The memo starts anew once it holds ``memo`` pieces or 16 times as many characters. This bounds
    memory and never changes an id.
    """

    #: New pieces of this form are encoded as one text, with a separator whose id none of them has.
    _plain, _between = re.compile(r"[^\s,]+").fullmatch, " , "

    def __init__(self, path: str, memo: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.model._resize_cache(0)  # the memo here takes its place
        self._tokenizer, self._encode = tokenizer, tokenizer.encode_batch_fast
        (self._mark,) = self._encode([self._between], add_special_tokens=False)[0].ids
        self._most = memo
        self._forget()

    def _forget(self) -> None:
        self._number, self._chars = _Numbers(), 0
        self._start, self._length = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        self._ids, self._used = np.zeros(1 << 18, np.uint32), 0

    def _make_room(self) -> None:
        if len(self._number) > self._most or self._chars > 16 * self._most:
            self._forget()

    def _learn(self, new: list[str]) -> None:
        """Encode ``new`` pieces and store their ids."""
        if not new:
            return
        plain = [p for p in new if self._plain(p)]
        other = [p for p in new if not self._plain(p)]
        if plain:
            self._store_marked(plain, self._encode([self._between.join(plain)], add_special_tokens=False)[0].ids)
        rest = [e.ids for e in self._encode(other, add_special_tokens=False)]
        self._store(other, np.array([i for r in rest for i in r], np.uint32), np.array([len(r) for r in rest], np.int64))

    def _store_marked(self, pieces: Sequence[str], ids: list[int]) -> None:
        """Keep the ids of new ``pieces``, between which ``ids`` holds the separator's."""
        flat = np.array(ids, np.uint32)
        is_mark = flat == self._mark
        self._store(pieces, flat[~is_mark], np.diff(np.append(np.flatnonzero(is_mark), len(flat)), prepend=-1) - 1)

    def _store(self, pieces: Sequence[str], flat: np.ndarray, lengths: np.ndarray) -> None:
        """Keep the ids of new ``pieces``, which lie one after another in ``flat``."""
        at = np.array([self._number[p] for p in pieces], np.int64)
        while self._used + len(flat) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        while len(self._number) > len(self._start):
            self._start, self._length = (np.concatenate([x, np.zeros_like(x)]) for x in (self._start, self._length))
        self._ids[self._used : self._used + len(flat)] = flat
        self._start[at] = self._used + np.cumsum(lengths) - lengths
        self._length[at] = lengths
        self._used += len(flat)
        self._chars += sum(map(len, pieces))

    def ids(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each whole text as unsigned 32-bit integers; a null text has none."""
        for some in batched(texts, 100):
            self._make_room()
            numbers = [np.array(list(map(self._number.__getitem__, _word_pieces(t or ""))), np.int64) for t in some]
            self._learn(self._number.take_new())
            for at in numbers:
                lengths = self._length[at]
                ends = np.cumsum(lengths)
                yield self._ids[np.repeat(self._start[at] - ends + lengths, lengths) + np.arange(ends[-1])]


class ByteEncoder(Encoder):
    """Encodes texts with a byte-level vocabulary, which keeps white space: a word carries the space before it.

    Texts are cut as bytes, for a whole column at once, and each distinct piece of it is looked up once.
    """

    _plain, _between = re.compile(r" ?\S+").fullmatch, "\n"

    def __init__(self, path: str, memo: int = 800_000):
        super().__init__(path, memo)
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Split

        # White space before a special token is cut as at the end of a text.
        self._solid = _SOLID.copy()
        self._solid[[t.content.encode()[0] for t in self._tokenizer.get_added_tokens_decoder().values()]] = False
        # A word of letters is never cut, so it can skip the tokenizer's own search for cuts.
        cuts = self._tokenizer.pre_tokenizer
        usual = isinstance(cuts, ByteLevel) and cuts.use_regex and not cuts.add_prefix_space and self._tokenizer.normalizer is None
        self._words = Tokenizer(self._tokenizer.model) if usual else None
        if usual:
            self._words.pre_tokenizer = Split(_BYTE_LETTERS[10], "isolated")

    def _learn(self, new: list[str]) -> None:
        words, other = [], []
        for piece in new:
            (words if self._words and _LATIN_WORD(piece) else other).append(piece)
        for some in batched(words, 10_000):
            text = "\n".join(some).encode().decode("latin-1").translate(_BYTE_LETTERS)
            self._store_marked(some, self._words.encode_batch_fast([text], add_special_tokens=False)[0].ids)
        super()._learn(other)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all whole texts, one after another and each followed by ``end_id``, and the number of
        ids of each. A null text has the end id alone."""
        self._make_room()
        data, bounds = text_bytes(texts)
        data, bounds = data[bounds[0] :], bounds - bounds[0]
        starts = _byte_cuts(data, bounds, self._solid)
        pieces = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)]).dictionary_encode()
        number = np.array(list(map(self._number.__getitem__, pieces.dictionary.to_numpy(zero_copy_only=False))), np.int64)
        self._learn(self._number.take_new())
        at = number[pieces.indices.to_numpy()]
        lengths = self._length[at]
        ends = np.cumsum(lengths)
        ids = self._ids[np.repeat(self._start[at] - ends + lengths, lengths) + np.arange(lengths.sum())]
        stops = np.append(0, ends)[np.searchsorted(starts, bounds)]
        return np.insert(ids, stops[1:], np.uint32(end_id)), np.diff(stops) + 1


@cache
def encoder(path: str, drops_space: bool = False) -> Encoder:
    """This worker process's encoder of a tokenizer file; its memo serves all tasks that the worker runs.

    ``drops_space`` says that the vocabulary ignores white space.
    """
    return Encoder(path) if drops_space else ByteEncoder(path)
