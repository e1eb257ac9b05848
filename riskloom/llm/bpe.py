"""Exact byte-pair encoding in linear time, from a tokenizer's published merge list.

Two neighbouring tokens can stand in an encoding exactly when merging by rank would
not have joined anything across their border. That test depends on the pair alone, so
it is kept in a table, and encoding becomes a search for compatible tokens:

* ``encode`` finds all tokens in a piece with an Aho-Corasick automaton, takes the
  longest at each place, and steps back when nothing fits;
* ``prefix_counts`` finds, for every prefix, its one possible last token, and with it
  the number of tokens of that prefix.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from functools import lru_cache
from math import inf

import ahocorasick
import numpy as np
import regex
from tokenizers import Tokenizer

# Split patterns of the two tokenizer families, as their files and libraries define them.
BYTE_LEVEL_WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# A single space between other characters; new pieces start there.
LONE_SPACE = re.compile(r" (?!\s)(?<!\s )")
# Blocks where characters were added lately; there the tokenizer's own tables decide on case and class.
NEW_CHARACTERS = re.compile("[\u0870-\u08ff\u0c00-\u0cff\u1c80-\u1cff\u2c00-\u2e7f\ua7c0-\ua7ff\U00010000-\U0010ffff]")
# A word end is one symbol of its own: the byte's code plus this.
WORD_END = 0x100
# Pieces up to this length are remembered; longer ones are rarely met again. The bounds keep each
# table of a Python worker under about 50 MB.
REMEMBERED_LENGTH = 80
REMEMBERED_PIECES = 200_000
REMEMBERED_PAIRS = 400_000


def byte_symbols() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(0x100) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Merges:
    """A merge list as tokens over byte symbols, and the compatibility of token pairs."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model = settings["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.word_end: str = model.get("end_of_word_suffix") or ""
        size = max([*self.vocabulary.values(), *self.special.values()]) + 1
        self.size = size
        self.form = [""] * size
        self.born = [-1] * size
        self.left, self.right = [-1] * size, [-1] * size
        self.merged: dict[int, int] = {}
        for char, byte in byte_symbols().items():
            self.form[self.vocabulary[char]] = chr(byte)
            if self.word_end:
                self.form[self.vocabulary[char + self.word_end]] = chr(byte + WORD_END)
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            left, right, token = self.vocabulary[a], self.vocabulary[b], self.vocabulary[a + b]
            self.form[token] = self.form[left] + self.form[right]
            self.born[token], self.left[token], self.right[token] = rank, left, right
            self.merged[left * size + right] = rank
        self.length = [len(f) for f in self.form]
        self.pairs: dict[int, bool] = {}
        self.tokens = {form: token for token, form in enumerate(self.form) if form and self.reachable(token)}
        self.automaton = ahocorasick.Automaton()
        for form, token in self.tokens.items():
            self.automaton.add_word(form, token)
        self.automaton.make_automaton()

    def reachable(self, token: int) -> bool:
        """Whether merging the token's own symbols by rank ends in the token."""
        return self.born[token] < 0 or self._apart(self.left[token], self.right[token], self.born[token])

    def compatible(self, a: int, b: int) -> bool:
        """Whether ``a`` followed by ``b`` stays as it is under merging by rank."""
        key = a * self.size + b
        known = self.pairs.get(key)
        if known is None:
            if len(self.pairs) >= REMEMBERED_PAIRS:
                self.pairs.clear()
            known = self.pairs[key] = self._apart(a, b, inf)
        return known

    def _apart(self, a: int, b: int, until: float) -> bool:
        """Undo the merges at the border, latest first, and look for one that would have crossed it before.

        Of equal merges the leftmost goes first, so a crossing merge beats an equal one
        on the right side, not on the left.
        """
        left_until = right_until = until
        while True:
            crossing = self.merged.get(a * self.size + b)
            if crossing is not None and crossing < left_until and crossing <= right_until and crossing != until:
                return False
            if self.born[a] > self.born[b]:
                left_until, a = self.born[a], self.right[a]
            elif self.born[b] >= 0:
                right_until, b = self.born[b], self.left[b]
            else:
                return True

    def encode(self, symbols: str) -> list[int]:
        """Token ids of one piece."""
        starting: list[list[int]] = [[] for _ in symbols]
        for end, token in self.automaton.iter(symbols):
            starting[end + 1 - self.length[token]].append(token)
        tokens: list[int] = []
        dead: set[int] = set()
        at = 0
        while at < len(symbols):
            options = starting[at]
            while options:
                token = options.pop()
                if at + self.length[token] not in dead and (not tokens or self.compatible(tokens[-1], token)):
                    tokens.append(token)
                    at += self.length[token]
                    break
            else:
                dead.add(at)
                at -= self.length[tokens.pop()]
        return tokens

    def prefix_counts(self, symbols: str) -> list[int]:
        """Number of tokens of every prefix of one piece, the empty one included.

        The automaton gives the tokens that end at each place; exactly one of them can follow the
        last token of what stands before it.
        """
        last, counts = [-1], [0]
        length, known, size = self.length, self.pairs, self.size
        for end, token in self.automaton.iter(symbols):
            if end + 1 == len(counts):
                start = end + 1 - length[token]
                if start:
                    fits = known.get(last[start] * size + token)
                    if fits is None:
                        fits = self.compatible(last[start], token)
                    if not fits:
                        continue
                last.append(token)
                counts.append(counts[start] + 1)
        return counts


@lru_cache(maxsize=2)
def merges(path: str) -> Merges:
    """The merge list of a tokenizer file, built once per Python process."""
    return Merges(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Remembered(dict):
    """Results of a function of one text piece, for pieces that come up again and again."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, piece: str):
        result = self.compute(piece)
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = result
        return result


class TextPieces:
    """Splits whole texts into the pieces that a tokenizer encodes on their own.

    A single space between two other characters always starts a new piece, so texts are
    first cut there into chunks; most chunks are met many times, and what is worked out
    for one can be kept.
    """

    def __init__(self, path: str):
        self.merges = merges(path)
        self.words = bool(self.merges.word_end)
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.merges.special)) + ")")
        tokenizer = Tokenizer.from_file(path)
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.bytes = byte_symbols()

    def parts(self, text: str) -> list[str]:
        """The text cut at strings of special tokens, which stand at the odd places."""
        return self.special.split(text) if "<|" in text else [text]

    def pieces(self, chunk: str) -> list[str]:
        """Pieces of a chunk as byte symbols."""
        if NEW_CHARACTERS.search(chunk):
            if self.words:
                chunk = self.normalizer.normalize_str(chunk)
            found = ["".join(chr(self.bytes[c]) for c in piece) for piece, _ in self.splitter.pre_tokenize_str(chunk)]
        else:
            found = lower_case_words(chunk) if self.words else BYTE_LEVEL_WORDS.findall(chunk)
            if not chunk.isascii():
                found = [piece.encode().decode("latin-1") for piece in found]
        return [piece[:-1] + chr(ord(piece[-1]) + WORD_END) for piece in found] if self.words else found


class TextEncoder(TextPieces):
    """Whole texts to token ids, as little-endian unsigned 32-bit integers.

    Strings of special tokens inside a text stand for those tokens, which is the
    libraries' default.
    """

    def __init__(self, path: str):
        super().__init__(path)
        self.piece_ids = Remembered(lambda piece: array("I", self.merges.encode(piece)).tobytes())
        self.chunk_ids = Remembered(lambda chunk: self._chunk(" " + chunk))

    def _chunk(self, chunk: str) -> bytes:
        return b"".join(map(self.piece_ids.__getitem__, self.pieces(chunk)))

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text."""
        ids = []
        for i, part in enumerate(self.parts(text)):
            if i % 2:
                ids.append(array("I", [self.merges.special[part]]).tobytes())
            else:
                first, *rest = LONE_SPACE.split(part)
                ids.append(self._chunk(first))
                ids.extend(map(self.chunk_ids.__getitem__, rest))
        return b"".join(ids)


class TokenStrings:
    """The strings of a tokenizer file's tokens in one table, which offsets cut."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        tokens = settings["model"]["vocab"] | {t["content"]: t["id"] for t in settings["added_tokens"]}
        strings = [b""] * (max(tokens.values()) + 1)
        for text, token in tokens.items():
            strings[token] = text.encode() + b" "
        self.strings = np.frombuffer(b"".join(strings), np.uint8)
        self.offsets = np.cumsum([0, *map(len, strings)])

    def decode(self, ids: bytes) -> bytes:
        """Strings of the tokens with a space between, in UTF-8."""
        tokens = np.frombuffer(ids, "<u4")
        if not len(tokens):
            return b""
        starts = self.offsets[tokens]
        lengths = self.offsets[tokens + 1] - starts
        ends = np.cumsum(lengths)
        places = np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])
        return self.strings[places[:-1]].tobytes()


LOWER_CASE_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


def lower_case_words(text: str) -> list[str]:
    """Words of the vocabulary with word ends: composed characters, lower case, white space dropped.

    Every character is lowered on its own, so a final capital sigma becomes a plain one.
    """
    if not text.isascii():
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    return LOWER_CASE_WORDS.findall(text.lower())


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, built once per Python process."""
    return TextEncoder(path)


@lru_cache(maxsize=2)
def token_strings(path: str) -> TokenStrings:
    """The decoding table of a tokenizer file, built once per Python process."""
    return TokenStrings(path)
