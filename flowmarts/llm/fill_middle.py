"""Training texts for filling in a missing middle.

A text is cut in two places between words, and its three parts are put in an order in which the
middle comes last, so that a model reading from left to right has seen both sides of it. Marks in
front of the parts tell which is which:

- ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
- ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
- ``plain``: the text as it is

Either order is one exchange of two neighbouring blocks of the marked text. Exchanging them back
and taking the marks out restores the text exactly.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = MARKS = b"<P>", b"<S>", b"<M>"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def unit_ends(text: bytes) -> np.ndarray:
    """Where each unit of a text ends: a word with the white space before it, or white space at
    the end of the text."""
    space = _IS_SPACE[np.frombuffer(text, np.uint8)]
    ends = np.flatnonzero(~space & np.append(space[1:], True)) + 1
    return np.append(ends, len(text)) if len(text) and space[-1] else ends


def exchange(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange the blocks ``start:middle`` and ``middle:end`` in place: reversing each block and
    then both together."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def rearranged(text: bytes, first: int, second: int, form: str) -> bytes:
    """``text`` with the stretch ``first:second`` last, in the order of ``form``."""
    buffer = bytearray(text)
    for at, mark in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[at:at] = mark
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    exchange(buffer, middle if form == "psm" else 0, suffix, len(buffer))
    return bytes(buffer)


def restored_text(output: bytes, form: str) -> bytes:
    """The text that :func:`rearranged` was given."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    start, middle = (buffer.index(SUFFIX), buffer.index(MIDDLE)) if form == "psm" else (0, buffer.index(PREFIX))
    exchange(buffer, start, middle, len(buffer))
    for mark in MARKS:
        at = buffer.index(mark)
        del buffer[at:at + len(mark)]
    return bytes(buffer)


def _chars(text: bytes) -> int:
    """Code points of UTF-8 bytes: all bytes but those that continue a code point."""
    return int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))


def _transformed(text: bytes | None, key: str, rate: int, suffix_first: int) -> tuple:
    text, digest = text or b"", hashlib.sha256(key.encode()).hexdigest()
    one, two, chance, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    ends = unit_ends(text)
    n = len(ends)
    if not text or chance % 100 >= rate or any(mark in text for mark in MARKS):
        return n, "plain", None, None, text
    form = "spm" if order % 100 < suffix_first else "psm"
    first, second = (int(ends[cut - 1]) if cut else 0 for cut in sorted((one % (n + 1), two % (n + 1))))
    return n, form, _chars(text[:first]), _chars(text[first:second]), rearranged(text, first, second, form)


def fill_in_middle(text: Column, key: Column, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> Column:
    """Column function: ``text`` prepared for learning to fill in its middle.

    Returns ``n`` (units of the text), ``form``, ``prefix_chars`` and ``middle_chars`` (code
    points, null if plain) and ``output``. ``rate`` percent of the texts are rearranged, of which
    ``suffix_first`` percent have form ``spm``. What happens to a text depends on ``seed``, its
    ``key`` and itself only, so reruns agree. Null texts count as empty, null keys as empty keys.
    Empty texts and texts that contain a mark stay plain.
    """
    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output binary")
    def transform(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        rows = [_transformed(t, f"{seed}:{k or ''}", rate, suffix_first) for t, k in zip(texts, keys, strict=True)]
        return pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])

    out = transform(text.cast("binary"), key.cast("string"))
    return out.withField("output", out["output"].cast("string"))


def original_text(output: Column, form: Column) -> Column:
    """Column function: the text that :func:`fill_in_middle` has made ``output`` from."""
    @F.pandas_udf("binary")
    def restore(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([restored_text(o, f) for o, f in zip(outputs, forms, strict=True)], dtype=object)

    return restore(output.cast("binary"), form).cast("string")
