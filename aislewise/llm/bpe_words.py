"""Vectorized pre-tokenization for byte-level BPE: split texts into words that merges cannot cross.

A word is an English contraction such as ``'ll``; a run of letters, digits or other non-whitespace
characters with an optional leading space; or a run of whitespace. A word boundary therefore
depends on at most :data:`CONTEXT_CHARACTERS` characters on either side.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from aislewise.llm.batches import (
    to_binary_array,
    to_code_points,
    lengths_to_offsets,
    concat_ranges,
)

CONTEXT_CHARACTERS = 4

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
# Suffixes that form a contraction after an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class PreTokenizer:
    """Splits texts into words. Each of the ``special_tokens`` is always a word of its own."""

    def __init__(self, special_tokens: Sequence[str]):
        pattern = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._special = re.compile(f"({pattern or '(?!)'})")
        self._classes = np.zeros(0, np.uint8)

    def __call__(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Return the UTF-8 words of all texts as a flat array, and each text's offset into it."""
        split_texts = [self._special.split(text) for text in texts]
        segments = [segment for parts in split_texts for segment in parts]
        is_special = np.array(
            [i % 2 for parts in split_texts for i in range(len(parts))], bool
        )
        code_points, offsets = to_code_points(segments)

        is_word_start = self._word_beginnings(code_points, offsets)
        is_word_start[
            concat_ranges(
                offsets[:-1][is_special] + 1, np.diff(offsets)[is_special] - 1
            )
        ] = False
        boundaries = np.flatnonzero(is_word_start)
        data = np.frombuffer("".join(texts).encode(), np.uint8)
        byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        text_offsets = offsets[
            lengths_to_offsets([len(parts) for parts in split_texts])
        ]
        return to_binary_array(data, byte_offsets[boundaries]), np.searchsorted(
            boundaries, text_offsets
        )

    def _word_beginnings(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask of word starts, with a trailing True marking the end of input."""
        classes = self._classify(code_points)
        is_segment_start = np.zeros(len(code_points) + 1, bool)
        is_segment_start[offsets] = True
        is_word_start = is_segment_start.copy()
        is_word_start[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before a word; if it is a space, it joins the word.
        is_whitespace = classes == _SPACE
        precedes_word = (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_segment_start[1:-1]
        )
        is_word_start[:-2] |= precedes_word
        is_word_start[1:-1] &= ~(precedes_word & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for pos, letter in enumerate(suffix, start=1):
                matches = matches[~is_segment_start[matches + pos]]
                matches = matches[code_points[matches + pos] == ord(letter)]
            is_word_start[matches + 1] = False
            is_word_start[matches + 1 + len(suffix)] = True
        return is_word_start

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Return the character class of each code point.

        Classes come from the tokenizers library, whose Unicode tables differ from Python's, and
        are cached per code point.
        """
        n_missing = int(code_points.max(initial=0)) + 1 - len(self._classes)
        self._classes = np.pad(
            self._classes, (0, max(n_missing, 0)), constant_values=_UNKNOWN
        )
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(
            code_points[self._classes[code_points] == _UNKNOWN]
        ):
            matches = (
                kind
                for kind, char in _CHAR_CLASS_EXAMPLES.items()
                if len(split(char + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matches, _SPACE)
        return self._classes[code_points]
