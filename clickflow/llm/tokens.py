"""Tokenizer output for whole texts, with each distinct piece of text encoded once.

A byte-level BPE tokenizer always starts a new token where white space follows other
text, so a text may be cut there without changing its tokens.  That is used twice: long
texts are read in slices of bounded size, and every slice falls into short pieces that
repeat a lot.  Only pieces not met before go to the tokenizer, in batches balanced by
bytes.  A run without white space is never cut.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import Any

# Characters with the Unicode White_Space property: what ``\s`` means to the tokenizer.
_BLANK = "\t-\r " + "".join(map(chr, [
    0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
_PIECE = re.compile(f"[{_BLANK}]*[^{_BLANK}]+|[{_BLANK}]+")
_CUT = re.compile(f"(?<=[^{_BLANK}])[{_BLANK}]")

SLICE_CHARS = 1 << 20
BATCH_BYTES = 1 << 18
KNOWN_PIECES = 1_000_000
KNOWN_CHARS = 1 << 26       # in all pieces remembered; a longer one is forgotten at the next new piece


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def slices(text: str, size: int = SLICE_CHARS) -> Iterator[str]:
    """``text`` in order, cut at the first safe boundary after every ``size`` characters."""
    start = 0
    while len(text) - start > size and (cut := _CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def balanced(pieces: Iterable[str], size: int = BATCH_BYTES) -> Iterator[list[str]]:
    """``pieces`` in batches of about ``size`` bytes."""
    batch, held = [], 0
    for piece in pieces:
        batch.append(piece)
        held += len(piece.encode("utf-8", "surrogatepass"))
        if held >= size:
            yield batch
            batch, held = [], 0
    if batch:
        yield batch


class PieceEncoder:
    """Maps pieces of text to ``keep(encoding)``, remembering at most ``KNOWN_PIECES`` of
    ``KNOWN_CHARS`` characters."""

    def __init__(self, path: str, keep: Callable[[Any], Any]):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks side by side
        self._tokenizer = Tokenizer.from_file(path)
        self._keep = keep
        self._known: dict[str, Any] = {}
        self._chars = 0

    def encode(self, text: str) -> list[Any]:
        """What is kept of each piece of ``text``, in order."""
        pieces = _PIECE.findall(text)
        known = self._known
        try:
            return list(map(known.__getitem__, pieces))
        except KeyError:
            new = set(pieces).difference(known)
            self._chars += sum(map(len, new))
            if len(known) + len(new) > KNOWN_PIECES or self._chars > KNOWN_CHARS:
                known.clear()
                new = set(pieces)
                self._chars = sum(map(len, new))
            for batch in balanced(new):
                encoded = self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
                known.update(zip(batch, map(self._keep, encoded)))
            return list(map(known.__getitem__, pieces))


def _id_bytes(encoding: Any) -> bytes:
    import numpy as np

    return np.array(encoding.ids, dtype="<u4").tobytes()


@lru_cache(maxsize=1)
def length_encoder(path: str) -> PieceEncoder:
    """One encoder per Python worker that keeps token counts only."""
    return PieceEncoder(path, len)


@lru_cache(maxsize=1)
def id_encoder(path: str) -> PieceEncoder:
    """One encoder per Python worker that keeps ids as little-endian 32-bit numbers."""
    return PieceEncoder(path, _id_bytes)
