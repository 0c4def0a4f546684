"""Column expressions over fuzzy digests ``block_size:signature:double_signature``.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation (or, for the higher-order array functions, in the JVM's
interpreted path) and never crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a digest before validation.
TRIM_CHARS = " \t\r\n"

# Validation failures, in the order they are checked.
ERROR_REASONS = ("null", "empty", "fields", "block_size", "charset", "length")

# Longest signature a digest may carry (either part).
MAX_SIGNATURE_LENGTH = 64

# Width of the substring windows that are indexed and compared.
GRAM_WIDTH = 7

# 6-bit base64 value of each ASCII character that a signature can hold.
_BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
_VALUE_OF_ASCII = [max(_BASE64.find(chr(c)), 0) for c in range(128)]

_SIG_CHARSET = r"\A[A-Za-z0-9+/]*\z"
_BLOCK_SIZE_PATTERN = r"\A[0-9]{1,19}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_digest(c: Column | str) -> Column:
    """Strip spaces, tabs, CR and LF from both ends; nothing else changes."""
    return F.btrim(_col(c), F.lit(TRIM_CHARS))


def _fields(trimmed: Column) -> Column:
    return F.split(trimmed, ":", -1)


def _block_size_value(field: Column) -> Column:
    # 1 to 19 ASCII digits, leading zeros allowed; values beyond 2^63-1 fail the cast.
    return F.when(field.rlike(_BLOCK_SIZE_PATTERN), field.try_cast("bigint"))


def digest_error(c: Column | str) -> Column:
    """Reason a raw digest is invalid, or null when it is valid.

    The first failing rule wins: null, empty (after trimming), fields (not
    exactly three ':'-separated fields), block_size (not 1..2^63-1 written as
    1 to 19 digits), charset (a signature holds a non-base64 character),
    length (a signature is longer than 64 characters).
    """
    raw = _col(c)
    t = trim_digest(raw)
    parts = _fields(t)
    bs = _block_size_value(F.get(parts, 0))
    sig, dsig = F.get(parts, 1), F.get(parts, 2)
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(t == "", F.lit("empty"))
        .when(F.size(parts) != 3, F.lit("fields"))
        .when(bs.isNull() | (bs < 1), F.lit("block_size"))
        .when(~(sig.rlike(_SIG_CHARSET) & dsig.rlike(_SIG_CHARSET)), F.lit("charset"))
        .when(
            (F.length(sig) > MAX_SIGNATURE_LENGTH) | (F.length(dsig) > MAX_SIGNATURE_LENGTH),
            F.lit("length"),
        )
    )


def parsed_parts(c: Column | str) -> tuple[Column, Column, Column]:
    """(block_size, sig, double_sig) of a digest, without validation."""
    parts = _fields(trim_digest(c))
    return (
        _block_size_value(F.get(parts, 0)),
        F.get(parts, 1),
        F.get(parts, 2),
    )


def collapse_runs(sig: Column | str) -> Column:
    """Cut every run of four or more equal characters down to three (case-sensitive)."""
    return F.regexp_replace(_col(sig), r"(.)\1{3,}", "$1$1$1")


def _char_values(sig: Column) -> Column:
    """Array of the 6-bit base64 values of a valid signature's characters, followed by a 0."""
    values = F.lit(_VALUE_OF_ASCII).cast("array<bigint>")
    return F.transform(F.split(F.concat(sig, F.lit("A")), "", -1), lambda ch: F.get(values, F.ascii(ch)))


def _with_later(array: Column, places: int, combine) -> Column:
    """Each element combined with the one ``places`` after it; null where there is none."""
    return F.zip_with(array, F.slice(array, places + 1, F.size(array)), combine)


def _pairs(values: Column) -> Column:
    """12-bit value of each character and the next."""
    return _with_later(values, 1, lambda a, b: F.shiftleft(a, 6).bitwiseOR(b))


def _triples(pairs: Column) -> Column:
    """The three bytes that each four characters decode to, the first byte lowest.

    Multiplying by 2^16 + 1 puts a copy of the bits where a byte's new place is.
    """
    twice = F.lit(2**16 + 1).cast("bigint")
    low = lambda a: F.shiftright(a * twice, 4).bitwiseAND(F.lit(0xFFFF).cast("bigint"))
    high = lambda b: (b * twice).bitwiseAND(F.lit(0xFF0F00).cast("bigint"))
    return _with_later(pairs, 2, lambda a, b: low(a).bitwiseOR(high(b)))


def _grams(triples: Column) -> Column:
    """Distinct 40-bit grams, ascending: three bytes of each window and two of those four characters on.

    Base64-decoding the window padded with '=' gives these five bytes, which
    are read as a little-endian unsigned integer. A signature of length n has
    max(0, n - 6) windows; no window gives an empty array.
    """
    two_bytes = F.lit(0xFFFF).cast("bigint")
    windows = _with_later(triples, 4, lambda a, b: a.bitwiseOR(F.shiftleft(b.bitwiseAND(two_bytes), 24)))
    return F.sort_array(F.array_distinct(F.slice(windows, 1, F.greatest(F.size(triples) - GRAM_WIDTH, F.lit(0)))))


def gram_values(sig: Column | str) -> Column:
    """Distinct 40-bit 7-gram values of an already collapsed signature, ascending.

    Self-contained form for one-off use; tables should go through
    :func:`with_gram_columns`, which computes each step once.
    """
    return _grams(_triples(_pairs(_char_values(_col(sig)))))


def with_gram_columns(df, sig: Column, dsig: Column, out: tuple[str, str] = ("grams", "double_grams")):
    """Add the gram arrays of two collapsed signature expressions to ``df``.

    Neighbouring windows share most of their characters, so characters are
    joined to pairs, pairs to decoded bytes and these to grams. Each step reads
    a projection of the one before, which is computed once.
    """
    tmp = ("__sv", "__dv")
    staged = df.select("*", _char_values(sig).alias(tmp[0]), _char_values(dsig).alias(tmp[1]))
    for step in (_pairs, _triples):
        staged = staged.select(*df.columns, *[step(F.col(c)).alias(c) for c in tmp])
    return staged.select(
        *[c for c in df.columns if c not in out], *[_grams(F.col(c)).alias(name) for c, name in zip(tmp, out)]
    )


def text_grams(sig: Column | str) -> Column:
    """Every 7-character substring of ``sig`` in position order, duplicates kept."""
    return F.regexp_extract_all(_col(sig), F.lit(r"(?=(.{7}))"), 1)


def double_scale(block_size: Column | str) -> Column:
    """Scale of the double signature, 2 x block size.

    Beyond the range of a long it wraps to a negative value. No signature has
    such a scale, so these parts still meet each other and nothing else.
    """
    return F.shiftleft(_col(block_size).cast("bigint"), 1)
