"""Winnowing fingerprints: a sparse, position-keeping set of k-gram hashes per text.

All k-grams of code points are hashed with a rolling polynomial, and from every
window of ``window`` neighbouring hashes the smallest is kept, the rightmost one on
ties. Two texts that share any passage of ``window + k - 1`` code points therefore
share a fingerprint entry, wherever the passage lies; positions say where.

Defined results: null counts as the empty text, whose fingerprint is the empty
string; a text shorter than k is hashed whole; equal texts have equal fingerprints.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Length of a k-gram in code points; a power of two.
GRAM = 16
#: Neighbouring k-grams of which one is kept; a power of two.
WINDOW = 32
#: Rows whose fingerprints are made together.
SLICE = 256

_BASE = 0x9E3779B97F4A7C15
_MIX = 0xD6E8FEB86659FD93
_WORD = (1 << 64) - 1


def gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """32-bit hashes of all k-grams; of the whole text where it is shorter than one."""
    if len(codes) < gram:
        value = len(codes)
        for code in codes.tolist():
            value = (value * _BASE + code + 1) & _WORD
        hashes = np.array([value], dtype=np.uint64)
    else:
        hashes, width, base = codes.astype(np.uint64) + np.uint64(1), 1, _BASE
        while width < gram:
            hashes = hashes[:-width] * np.uint64(base) + hashes[width:]
            width, base = 2 * width, base * base & _WORD
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_MIX)
    return hashes >> np.uint64(32)


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> np.ndarray:
    """The kept k-grams of a text in order: rows of (hash, position)."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    if not len(codes):
        return np.empty((0, 2), dtype="<u4")
    hashes = gram_hashes(codes, gram)
    # The later of two equal hashes has the smaller low half, so a plain minimum breaks ties to the right.
    later = np.arange(0xFFFFFFFF, 0xFFFFFFFF - len(hashes), -1, dtype=np.uint64)
    least = (hashes << np.uint64(32)) | later
    if len(least) <= window:
        least = least.min(keepdims=True)
    else:
        width = 1
        while width < window:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
    kept = least[np.concatenate(([True], least[1:] != least[:-1]))]
    return np.stack([kept >> np.uint64(32), np.uint64(0xFFFFFFFF) - (kept & np.uint64(0xFFFFFFFF))], axis=1).astype("<u4")


def encode(entries: np.ndarray) -> str:
    """Entries as base64 of little-endian 32-bit (hash, position) pairs."""
    return base64.b64encode(entries.tobytes()).decode("ascii")


def decode(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), dtype="<u4").reshape(-1, 2)


def likeness(left: np.ndarray, right: np.ndarray) -> float:
    """Share of common hashes, 2|A and B| / (|A| + |B|): about the share of text in common. 1 for two empty texts."""
    a, b = np.unique(left[:, 0]), np.unique(right[:, 0])
    if not len(a) and not len(b):
        return 1.0
    return 2.0 * len(np.intersect1d(a, b, assume_unique=True)) / (len(a) + len(b))


def fingerprint_texts(
    rows: DataFrame,
    fingerprints: dict[str, str],
    likenesses: dict[str, tuple[str, str]] | None = None,
    *,
    gram: int = GRAM,
    window: int = WINDOW,
) -> DataFrame:
    """Replace text columns by their fingerprints and by how alike they are.

    ``fingerprints`` names a text column for each new column, ``likenesses`` two text
    columns. The text columns named are left out of the result, all others are kept. Each
    text is fingerprinted once, and few rows at a time are held besides Spark's own batch.
    """
    likenesses = likenesses or {}
    texts = list(dict.fromkeys([*fingerprints.values(), *(t for pair in likenesses.values() for t in pair)]))
    kept = [f for f in rows.schema if f.name not in texts]
    added = [T.StructField(n, T.StringType()) for n in fingerprints] + [T.StructField(n, T.DoubleType()) for n in likenesses]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                entries = {t: [winnow(x.as_py() or "", gram, window) for x in part.column(t)] for t in texts}
                made = [pa.array([encode(e) for e in entries[t]], pa.string()) for t in fingerprints.values()]
                made += [pa.array(map(likeness, entries[a], entries[b]), pa.float64()) for a, b in likenesses.values()]
                columns = [part.column(f.name) for f in kept] + made
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in [*kept, *added]])

    return rows.mapInArrow(compute, T.StructType([*kept, *added]))
