r"""Pre-tokenization of UTF-8 bytes into words for byte-level BPE. Merges never cross word boundaries.

Words are the matches of this pattern, vectorized across texts by comparing adjacent characters:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import sys

import numpy as np
import regex

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Letters and numbers added after Unicode 16.0. Tokenizer files are applied with that version's character classes.
_LATER_CODE_POINTS = (
    (0x558, 0x558),
    (0x58B, 0x58C),
    (0x88F, 0x88F),
    (0xC5C, 0xC5C),
    (0xCDC, 0xCDC),
    (0x208F, 0x208F),
    (0x209D, 0x209F),
    (0xA7CE, 0xA7CF),
    (0xA7D2, 0xA7D2),
    (0xA7D4, 0xA7D4),
    (0xA7DD, 0xA7F1),
    (0xAB6C, 0xAB6D),
    (0x107BB, 0x107BF),
    (0x10940, 0x10959),
    (0x10EC5, 0x10EEE),
    (0x11B0A, 0x11B0A),
    (0x11DB0, 0x11DF1),
    (0x1246F, 0x1247F),
    (0x12550, 0x12686),
    (0x16EA0, 0x16ED3),
    (0x16FF2, 0x16FF6),
    (0x187F8, 0x187FF),
    (0x18CD6, 0x18CDA),
    (0x18D09, 0x191D2),
    (0x1B123, 0x1B128),
    (0x1B168, 0x1B168),
    (0x1D6A6, 0x1D6A6),
    (0x1DF1F, 0x1DF24),
    (0x1DF2B, 0x1DFFF),
    (0x1E6C0, 0x1E6FF),
    (0x2B73A, 0x2B73F),
    (0x2B81E, 0x2B81E),
    (0x2CEA2, 0x2CEAD),
    (0x323B0, 0x33479),
    (0x3D000, 0x3FC3F),
)


def character_classes() -> np.ndarray:
    """Build the lookup table from code point to character class used by `find_word_starts`."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    class_table = np.full(len(all_chars), _OTHER, np.uint8)
    for pattern, char_class in (
        (r"\p{L}+", _LETTER),
        (r"\p{N}+", _NUMBER),
        (r"\s+", _SPACE),
    ):
        for match in regex.finditer(pattern, all_chars):
            class_table[match.start() : match.end()] = char_class
    for first, last in _LATER_CODE_POINTS:
        class_table[first : last + 1] = _OTHER
    return class_table


def find_word_starts(
    data: np.ndarray, boundaries: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    """Return the byte offset of each word in valid UTF-8. Matches and lookaheads never cross `boundaries`."""
    code_points = np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), "<u4")
    byte_offsets = ((data & 0xC0) != 0x80).nonzero()[0]
    char_classes = class_table[code_points]
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[np.searchsorted(byte_offsets, boundaries)] = True
    is_boundary[[0, -1]] = True

    is_word_start = is_boundary.copy()
    is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    # Split off the last whitespace character before a word, and attach it to the word if it is an ASCII space.
    leading_spaces = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_boundary[1:-1]
    ).nonzero()[0]
    is_word_start[leading_spaces] = True
    is_word_start[leading_spaces[code_points[leading_spaces] == ord(" ")] + 1] = False

    apostrophes = ((code_points == ord("'")) & is_word_start[:-1]).nonzero()[0]
    for suffix in _CONTRACTIONS:
        matches = apostrophes[apostrophes + len(suffix) < len(code_points)]
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_boundary[matches + offset]
            ]
        is_word_start[matches + 1], is_word_start[matches + len(suffix) + 1] = (
            False,
            True,
        )
    return byte_offsets[is_word_start[:-1]]
