"""Words for matching quoted text: A-Z in lower case, ASCII punctuation left out."""

from __future__ import annotations

import re
import string

import numpy as np

from callqa.llm.batches import word_hashes

_BLANK = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
def plain_words(text: bytes) -> np.ndarray:
    """Hashes of the words of a text, without regard to case and punctuation."""
    return word_hashes(text.translate(_BLANK))


# UTF-8 of U+3000 to U+303F, which are punctuation, and on to U+9FFF.
_IDEOGRAPH = re.compile(rb"\xe3\x80[\x80-\xbf]|([\xe3-\xe9][\x80-\xbf]{2})")


def script_words(text: bytes) -> np.ndarray:
    """The same, but each Chinese or Japanese character is a word, as no spaces part them."""
    return plain_words(_IDEOGRAPH.sub(lambda m: b" %b " % (m[1] or b""), text))


def phrases(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; a shorter text is one run."""
    width = min(width, len(words))
    if not width:
        return words
    mixed = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        mixed = (mixed ^ words[i:len(words) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed


def positions(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Place of each key in ``sorted_keys``, or -1 where it is missing."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == keys, at, -1)
