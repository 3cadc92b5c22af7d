"""Words of letters and digits in lower case, found by one table of bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

# A-Z become a-z; a-z, 0-9 and all bytes of longer characters stay; every other byte becomes a space.
LOWER_WORDS = bytes(
    x + 32 if 65 <= x <= 90 else x if x >= 128 or 48 <= x <= 57 or 97 <= x <= 122 else 32 for x in range(256))


def lower_words(texts: pa.Array) -> pa.Array:
    """Rewrite texts by ``LOWER_WORDS``. Every byte keeps its place; a null text becomes empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = data[offsets[0]:offsets[-1]].to_pybytes().translate(LOWER_WORDS) if data else b""
    return pa.Array.from_buffers(
        pa.large_binary(), len(texts), [None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(body)])


def word_blocks(text: bytes, size: int = BLOCK_BYTES) -> Iterator[bytes]:
    """Cut a rewritten text after the first space that follows each ``size`` bytes."""
    begin = 0
    while begin < len(text):
        end = text.find(b" ", begin + size) + 1 or len(text)
        yield text[begin:end]
        begin = end
