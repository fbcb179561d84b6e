"""Arrow batches of texts in parts of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PART_CHARS = 1_000_000


def parts(texts: pa.Array, chars: int = PART_CHARS) -> Iterator[slice]:
    """Slices of ``texts`` with about ``chars`` characters each, or a single longer text, so that a
    batch of long texts never turns into Python strings at once."""
    number = np.cumsum(pc.utf8_length(texts).fill_null(0).to_numpy(zero_copy_only=False)) // chars
    cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(texts)]
    yield from (slice(a, b) for a, b in zip(cuts, cuts[1:]) if a < b)
