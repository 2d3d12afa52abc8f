"""Split texts into the independent pieces that a word-level BPE tokenizer encodes one by one.

The tokenizer drops white space, so the stretches between it ("chunks") are encoded
independently of each other, and equal chunks have equal ids. Special tokens are cut out
of the raw text first, as the tokenizers library does.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# Unicode White_Space. str.split() also splits at the four separators U+001C to U+001F.
_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")
_SEPARATORS = re.compile("[\x1c-\x1f]")

#: Texts that are composed already and have the same lower case everywhere.
LATIN = regex.compile("[\x00-ɏ]*")

_SELVES = [*range(33, 127), *range(161, 173), *range(174, 256)]

#: The code points that stand for the 256 bytes in the vocabulary; bytes of visible characters are their own.
BYTE_SYMBOLS = np.zeros(256, np.uint32)
BYTE_SYMBOLS[_SELVES] = _SELVES
BYTE_SYMBOLS[BYTE_SYMBOLS == 0] = np.arange(256, 512 - len(_SELVES))

# This pattern never takes a letter, a digit and another sign of ASCII into one word. An apostrophe
# may start a contraction, and what follows ASCII may change it, so neither is told apart here.
_KINDS_APART = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LETTER, _DIGIT, _SIGN = 1, 2, 3
_KINDS = bytes(0 if b > 127 or b == ord("'") else _LETTER if chr(b).isalpha() else _DIGIT if chr(b).isdigit() else _SIGN for b in range(256))
_COMBINING = 0xCC  # first byte of the first combining mark in UTF-8; no earlier character has so high a byte


def word_pattern(spec: dict) -> regex.Pattern:
    """What a tokenizer file takes as words of a text in lower case."""
    return regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])


def chunks(text: str, special: re.Pattern) -> list[str]:
    """The text's chunks in order; special tokens stand as chunks of their own."""
    if special.search(text):
        parts = special.split(text)  # the pattern has one group, so matches stay in the list
        return [c for i, part in enumerate(parts) for c in ([part] if i % 2 else _plain(part))]
    return _plain(text)


def pieces(texts: list[str], special: re.Pattern, words: regex.Pattern) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The pieces of all texts in order, each distinct one held once, and how many there are up to every text's end.

    Pieces are chunks, cut further where two ASCII characters show that a word ends between them.
    Then A-Z are in lower case too, unless a combining mark could make another letter of them.
    """
    column = pa.array(texts, pa.string())
    odd = any(map(special.search, texts)) or pc.any(pc.match_substring_regex(column, _SEPARATORS.pattern)).as_py()
    split = pa.array([chunks(t, special) for t in texts], pa.list_(pa.string())) if odd else pc.utf8_split_whitespace(column)
    found = split.flatten()
    at = np.concatenate([[0], np.cumsum(pc.binary_length(found).to_numpy())])
    data = found.buffers()[2].to_pybytes()[: at[-1]] if at[-1] else b""
    begins = np.zeros(len(data) + 1, bool)
    if data and not odd and words.pattern == _KINDS_APART:
        kinds = np.frombuffer(data.translate(_KINDS), np.uint8)
        before, after = kinds[:-1], kinds[1:]
        begins[1:-1] = (before > 0) & (after > 0) & ((before != after) | (after == _DIGIT))
        if np.frombuffer(data, np.uint8).max() < _COMBINING:
            data = data.lower()
    begins[at] = True
    starts = np.flatnonzero(begins).astype(np.int32)
    cut = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
    return cut.dictionary_encode(), np.searchsorted(starts, at[split.offsets.to_numpy()[1:]])


def _plain(text: str) -> list[str]:
    if _SEPARATORS.search(text):
        return [c for c in _SPACE.split(text) if c]
    return text.split()


def special_pattern(contents: list[str]) -> re.Pattern:
    """A pattern that finds any of the special tokens, longest first."""
    if not contents:
        return re.compile("(?!)()")
    return re.compile("(" + "|".join(re.escape(c) for c in sorted(contents, key=len, reverse=True)) + ")")
