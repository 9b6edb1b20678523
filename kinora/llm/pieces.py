"""Cutting sequences into pieces, so that equal windows can only lie in pieces with equal anchors.

A window's anchor is the smallest hash among its grams. Equal windows have equal anchors,
wherever they lie, and neighbouring windows mostly share theirs. A piece is a longest run of
windows of one document with one anchor: far fewer pieces than windows have to be moved, and
windows are compared only within an anchor.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np

from kinora.llm.textblocks import covered


@dataclass
class Pieces:
    """``doc`` is a document's number in the block; ``first`` and ``last`` bound the window starts."""

    doc: np.ndarray
    anchor: np.ndarray
    first: np.ndarray
    last: np.ndarray
    #: Whether the anchor lies in the piece more than once, so that a piece may repeat itself.
    loops: np.ndarray

    def take(self, places: np.ndarray) -> Pieces:
        return Pieces(*(getattr(self, field.name)[places] for field in fields(self)))


def cut_pieces(grams: np.ndarray, bounds: np.ndarray, gram: int, length: int) -> Pieces:
    """Pieces of documents ``bounds[i]:bounds[i + 1]``, from the hashes of their grams by start."""
    begin, end = bounds[:-1], bounds[1:] - length + 1
    doc = np.flatnonzero(end > begin)
    begin, end = begin[doc], end[doc]
    if not len(doc):
        none = np.zeros(0, dtype=np.int64)
        return Pieces(none, none.astype(np.uint64), none, none, none.astype(bool))
    least = _sliding_minimum(grams, length - gram + 1)
    opens = np.ones(len(least), dtype=bool)
    opens[1:] = least[1:] != least[:-1]
    opens[begin] = True
    first = np.flatnonzero(opens & covered(begin, end, len(least)))
    at = np.searchsorted(begin, first, side="right") - 1
    last = np.minimum(np.append(first[1:], len(least)), end[at])
    # Where the anchor leaves a window before the piece ends, the piece holds it twice.
    leaves = np.concatenate([[0], np.cumsum(grams[:len(least)] == least)])
    return Pieces(doc[at], least[first], first, last, leaves[last - 1] > leaves[first])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    out, step = values, 1
    while 2 * step <= width:
        out = np.minimum(out[:-step], out[step:])
        step *= 2
    rest = width - step
    return np.minimum(out[:len(out) - rest], out[rest:]) if rest else out
