r"""Vectorized pre-tokenization of a batch of texts for a byte-level BPE tokenizer.

Splits match the pattern ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
"""

import re
import sys
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from wickline.llm.batches import Ragged

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Suffixes that form a separate pre-token together with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_SURROGATES = slice(0xD800, 0xE000)


@cache
def character_classes() -> np.ndarray:
    """Return a lookup table from code point to character class.

    The classes come from the tokenizers library, because Unicode versions disagree on recently added letters.
    """
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[_SURROGATES] = 0
    all_chars = code_points.tobytes().decode("utf-32-le")
    char_classes = np.full(len(code_points), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for _, (start, end) in Split(
            Regex(pattern), "removed", invert=True
        ).pre_tokenize_str(all_chars):
            char_classes[start:end] = char_class
    return char_classes


def pretoken_offsets(
    texts: Ragged, char_classes: np.ndarray, special_tokens: Sequence[bytes]
) -> np.ndarray:
    """Return the byte offset of each pre-token, followed by the total byte length. Special tokens are never split."""
    data = texts.values
    special_spans = np.array(
        list(_find_special_token_spans(texts, special_tokens)), np.int64
    ).reshape(-1, 2)
    # No split rule applies across a text or special token boundary.
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[texts.offsets] = is_boundary[special_spans.ravel()] = True
    byte_classes = _classify_bytes(data, char_classes)
    is_start = is_boundary.copy()
    is_start[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last whitespace character before a word; if it is a plain space, attach it to that word.
    is_space = byte_classes == _SPACE
    word_starts = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]) + 1
    last_space = word_starts - 1
    is_start[word_starts[data[last_space] == ord(" ")]] = False
    while (is_continuation_byte := data[last_space] >> 6 == 0b10).any():
        last_space -= is_continuation_byte
    is_start[last_space] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, start=1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True

    for start, end in special_spans:
        is_start[start + 1 : end] = False
    return np.flatnonzero(is_start)


def _classify_bytes(data: np.ndarray, char_classes: np.ndarray) -> np.ndarray:
    """Return the class of the character each byte belongs to. The input must be valid UTF-8."""
    byte_classes = char_classes[:256].take(data)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    byte_classes[non_ascii] = char_classes[code_points][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return byte_classes


def _find_special_token_spans(
    texts: Ragged, special_tokens: Sequence[bytes]
) -> Iterator[tuple[int, int]]:
    data = texts.values.tobytes()
    if present_tokens := [token for token in special_tokens if token in data]:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(present_tokens, key=len, reverse=True)))
        )
        for start, end in pairwise(texts.offsets.tolist()):
            yield from (match.span() for match in pattern.finditer(data, start, end))
