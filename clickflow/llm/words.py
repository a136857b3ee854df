"""Words of a text as runs of bytes other than ASCII white space."""

from __future__ import annotations

import re
from collections.abc import Iterator

_SPACE = re.compile(rb"[ \t-\r]")
CHUNK_BYTES = 1 << 22


def word_chunks(text: bytes, overlap: int, size: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """The words of ``text`` in lists of bounded size.

    Every list but the first starts with the last ``overlap`` words before it, so each run
    of ``overlap + 1`` words lies whole in exactly one list.
    """
    start, before = 0, []
    while start < len(text):
        cut = _SPACE.search(text, start + size)
        end = cut.start() if cut else len(text)
        new = text[start:end].split()
        if new:
            words = before + new
            yield words
            before = words[-overlap:] if overlap else []
        start = end
