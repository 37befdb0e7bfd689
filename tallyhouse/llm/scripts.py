"""Classify characters by Unicode script and split text into single-script words."""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tallyhouse.llm.arrays import lengths_to_offsets, find_run_starts
from tallyhouse.llm.texts import TokenizedTexts

# The Unicode blocks of each script, as inclusive ranges of code points.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x02FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF), (0xFB1D, 0xFB4F)],
    "Arabic": [
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x2D00, 0x2D2F)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

# Scripts written without spaces between words. Each letter is treated as a separate word.
UNSPACED_SCRIPTS = ["Thai", "Lao", "Myanmar", "Khmer", "Kana", "Han"]

# Character class names, indexed by class id.
CLASSES = ["separator", "mark", "digit", "other letter", *SCRIPT_RANGES]
SEPARATOR, MARK, DIGIT, OTHER_LETTER = range(4)
IS_UNSPACED = np.isin(CLASSES, UNSPACED_SCRIPTS)


@dataclass(frozen=True)
class ScriptWords(TokenizedTexts):
    """Lowercased UTF-32 words, each with its character class and its character span in the text."""

    classes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


@cache
def character_classes(with_digits: bool = False) -> np.ndarray:
    """Build a lookup table from code point to class id. Digits are separators unless ``with_digits`` is set."""
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    classes = np.zeros(len(characters), np.uint8)
    for pattern, class_id in [
        (r"\p{L}+", OTHER_LETTER),
        (r"\p{M}+", MARK),
        (r"\p{N}+", DIGIT * with_digits),
    ]:
        for match in regex.finditer(pattern, characters):
            classes[match.start() : match.end()] = class_id
    for script, blocks in SCRIPT_RANGES.items():
        for first, last in blocks:
            block = classes[first : last + 1]
            block[block == OTHER_LETTER] = CLASSES.index(script)
    return classes


def split_by_script(texts: pa.Array, class_lookup: np.ndarray) -> ScriptWords:
    """Split texts into maximal runs of one character class, using a table from ``character_classes``.

    Combining marks stay attached to their base character.
    """
    lowercased = pc.utf8_lower(texts)
    text_offsets = lengths_to_offsets(pc.utf8_length(lowercased).to_numpy() + 1) + 1
    code_points = np.frombuffer(
        " ".join(["", *lowercased.to_pylist(), ""]).encode("utf-32-le"), "<u4"
    )
    classes = class_lookup.take(code_points)

    marks = np.flatnonzero(classes == MARK)
    mark_run_starts = find_run_starts(marks - np.arange(len(marks)))
    classes[marks] = np.repeat(
        classes[marks[mark_run_starts] - 1], np.diff(mark_run_starts, append=len(marks))
    )

    is_boundary = np.r_[False, classes[1:] != classes[:-1]] | IS_UNSPACED.take(classes)
    is_boundary[marks] = False
    boundaries = np.flatnonzero(is_boundary)
    word_start_indices = np.flatnonzero(classes[boundaries] != SEPARATOR)
    starts = boundaries[word_start_indices]
    lengths = boundaries[word_start_indices + 1] - starts

    buffers = [
        None,
        pa.py_buffer(4 * lengths_to_offsets(lengths)),
        pa.py_buffer(code_points[classes != SEPARATOR]),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    offsets = np.searchsorted(starts, text_offsets)
    relative_starts = starts - np.repeat(text_offsets[:-1], np.diff(offsets))
    return ScriptWords(
        words.dictionary,
        words.indices.to_numpy(),
        offsets,
        classes[starts],
        relative_starts,
        lengths,
    )
