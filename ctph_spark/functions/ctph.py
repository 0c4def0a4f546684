"""Context-triggered piecewise hashing (CTPH) of raw bytes into a fuzzy digest.

Algorithm over bytes x of length N:

* Rolling value at each byte, from the last seven bytes c0 (newest) .. c6,
  missing ones 0: r = (sum_k (8 - k) * c_k + XOR_k (c_k << 5k)) mod 2^32.
* At scale m a piece ends after each byte where r mod m = m - 1.
* Block size b: the smallest 3 * 2^k with 64 * b >= N, halved while b > 3 and
  b gives fewer than 32 piece ends.
* Signature: the first 63 pieces at b; double signature: the first 31 at 2b.
  The rest of the input (even when empty) adds one more character unless
  the final r is 0.
* A piece's character: h = 39, then per byte h = ((19 * h) XOR byte) mod 64,
  written in the base64 alphabet.

All steps are whole-array NumPy operations. Bit k of a piece's hash depends on
lower bits and on itself only, so each of the six bits is one running XOR over
the content. With m = 3 * 2^k, "r mod m = m - 1" means that r mod 3 is 2 and
the lowest k bits of r are ones.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Base64 alphabet used for the signature characters.
B64_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"

MIN_BLOCK_SIZE = 3
SIGNATURE_LENGTH = 64
WINDOW = 7
PIECE_HASH_INIT = 39
PIECE_HASH_MULT = 19

#: Bytes that are hashed together; the arrays take some 30 times as much.
BATCH_BYTES = 1_000_000


def rolling_values(data: np.ndarray) -> np.ndarray:
    """Rolling value r after each byte."""
    n = len(data)
    padded = np.concatenate([np.zeros(WINDOW - 1, np.uint32), data.astype(np.uint32)])
    total, mixed = np.zeros(n, np.uint32), np.zeros(n, np.uint32)
    for k in range(WINDOW):
        ck = padded[WINDOW - 1 - k : WINDOW - 1 - k + n]
        total += np.uint32(8 - k) * ck
        mixed ^= ck << np.uint32(5 * k)
    return total + mixed


def piece_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The hash of each piece ``data[start:stop]``; starts increase, and no piece reaches into the next."""
    lengths = np.diff(starts, prepend=0, append=len(data))
    known = np.zeros(len(data) + 1, np.uint8)
    for k in range(6):
        before = known[:-1].copy()
        before[starts] = PIECE_HASH_INIT & ((1 << k) - 1)
        flips = ((before * np.uint8(PIECE_HASH_MULT)) ^ data) >> k & 1
        running = np.append(np.uint8(0), np.bitwise_xor.accumulate(flips))
        first = running[starts] ^ np.uint8(PIECE_HASH_INIT >> k & 1)
        known[1:] |= (running[1:] ^ np.repeat(np.append(np.uint8(0), first), lengths)) << k
    return np.where(stops > starts, known[stops], PIECE_HASH_INIT)


def _digests(contents: list[bytes]) -> list[str]:
    """Digests of several contents, worked on as one array with a window of zeros after each."""
    gap = bytes(WINDOW)
    data = np.frombuffer(b"".join(part for c in contents for part in (c, gap)), np.uint8)
    sizes = [len(c) for c in contents]
    begins = np.cumsum([0, *(n + WINDOW for n in sizes[:-1])])
    r = rolling_values(data)
    places = np.flatnonzero(r % np.uint32(3) == 2)
    values = r[places]
    low, high = np.searchsorted(places, begins), np.searchsorted(places, begins + sizes)

    starts, stops, blocks = ([], []), ([], []), []
    for begin, size, a, z in zip(begins.tolist(), sizes, low.tolist(), high.tolist(), strict=True):

        def ends(scale: int) -> np.ndarray:
            ones = np.uint32(scale // 3 - 1)
            return places[a:z][values[a:z] & ones == ones] + 1

        b = MIN_BLOCK_SIZE
        while b * SIGNATURE_LENGTH < size:
            b *= 2
        closed = ends(b)
        while b > MIN_BLOCK_SIZE and len(closed) < SIGNATURE_LENGTH // 2:
            b //= 2
            closed = ends(b)
        blocks.append(b)
        rest = [begin + size] if size and r[begin + size - 1] else []
        for n, cuts in enumerate((closed[: SIGNATURE_LENGTH - 1], ends(2 * b)[: SIGNATURE_LENGTH // 2 - 1])):
            stops[n].append([*cuts.tolist(), *rest])
            starts[n].append([begin, *cuts.tolist()][: len(stops[n][-1])])

    signatures = []
    for n in range(2):
        flat = [np.array([x for part in side[n] for x in part], np.int64) for side in (starts, stops)]
        text = "".join(B64_ALPHABET[h] for h in piece_hashes(data, *flat))
        cut = np.cumsum([0, *map(len, stops[n])]).tolist()
        signatures.append([text[i:j] for i, j in zip(cut, cut[1:], strict=False)])
    return [f"{b}:{s}:{d}" for b, s, d in zip(blocks, *signatures, strict=True)]


def digest_bytes(content: bytes) -> str:
    """Fuzzy digest ``block_size:signature:double_signature`` of ``content``."""
    return _digests([content])[0]


def digest_all(contents: Iterable[bytes | None]) -> list[str | None]:
    """Digests of all contents, a bounded number of bytes at a time; null stays null."""
    out: list[str | None] = []
    rows, held, size = [], [], 0
    for content in contents:
        if content is not None:
            if held and size + len(content) > BATCH_BYTES:
                for row, digest in zip(rows, _digests(held), strict=True):
                    out[row] = digest
                rows, held, size = [], [], 0
            rows.append(len(out))
            held.append(content)
            size += len(content)
        out.append(None)
    if held:
        for row, digest in zip(rows, _digests(held), strict=True):
            out[row] = digest
    return out


@F.pandas_udf(StringType())
def _digest_binary_udf(content: pd.Series) -> pd.Series:
    return pd.Series(digest_all(None if v is None else bytes(v) for v in content), dtype=object)


@F.pandas_udf(StringType())
def _digest_text_udf(text: pd.Series) -> pd.Series:
    return pd.Series(digest_all(None if v is None else v.encode("utf-8") for v in text), dtype=object)


# Marked nondeterministic so the optimizer keeps the hashing where it is
# placed: a filter on the digest would otherwise hash each row twice.
_hash_binary = _digest_binary_udf.asNondeterministic()
_hash_text = _digest_text_udf.asNondeterministic()


def hash_content(c: Column | str) -> Column:
    """Digest of a binary column; null stays null."""
    return _hash_binary(F.col(c) if isinstance(c, str) else c)


def hash_text(c: Column | str) -> Column:
    """Digest of the UTF-8 bytes of a string column, taken exactly as stored."""
    return _hash_text(F.col(c) if isinstance(c, str) else c)
