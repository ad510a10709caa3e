"""Fingerprints of texts that ignore the order of paragraphs and can be updated.

A paragraph (a line that is not empty) is hashed to a wide vector, and a text's
vector is the sum of its paragraphs' vectors, each lane modulo a power of two.
Adding or subtracting a paragraph's vector therefore inserts or deletes the paragraph without
reading the rest, and texts with the same paragraphs in any order are equal.

The vector has two parts:

* eight lanes modulo 2**32, hashes of the whole paragraph, which decide equality;
* the paragraph's number of clauses (pieces between punctuation marks) and, for
  64 random signs, how many clauses have each sign, modulo 2**24. Differences of
  such sums estimate how many clauses two texts share.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_LANES = 8
SIGN_LANES = 64
WHOLE_MASK = (1 << 32) - 1
COUNT_MASK = (1 << 24) - 1

#: Bits ``i`` and ``i + 32`` of a hash, as counts in the two halves of a long.
_TWO_BITS = (1 << 32) + 1


def _sum(values: Column, each, mask: int) -> Column:
    """The sum of ``each(value)`` modulo the power of two that ``mask`` stands for."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, value: (total + each(value)).bitwiseAND(mask))


def _whole_lane(paragraphs: Column, lane: int) -> Column:
    return _sum(paragraphs, lambda p: F.xxhash64(p, F.lit(lane)).bitwiseAND(WHOLE_MASK), WHOLE_MASK)


def _sign_lanes(hashes: Column, bit: int) -> Column:
    both = (COUNT_MASK << 32) + COUNT_MASK
    return _sum(hashes, lambda h: F.shiftrightunsigned(h, bit).bitwiseAND(_TWO_BITS), both)


def _clause_lanes(clauses: Column) -> list[Column]:
    pairs = [_sign_lanes(clauses, bit) for bit in range(SIGN_LANES // 2)]
    packed = F.array(*pairs)
    low = F.transform(packed, lambda v: v.bitwiseAND(COUNT_MASK))
    high = F.transform(packed, lambda v: F.shiftrightunsigned(v, 32).bitwiseAND(COUNT_MASK))
    return [F.array(F.size(clauses).cast("long").bitwiseAND(COUNT_MASK)), low, high]


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def multiset_vector(text: Column) -> Column:
    """The text's vector, an array of longs; NULL and blank-line-only texts give zeros."""
    filled = F.coalesce(text, F.lit(""))
    paragraphs = F.filter(F.split(filled, "\n"), lambda p: p != "")
    pieces = F.filter(F.split(filled, r"[.,;:!?|\n]+\s*"), lambda p: p != "")
    clauses = F.transform(pieces, lambda p: F.xxhash64(p))
    return F.concat(
        _let(paragraphs, lambda p: F.array(*[_whole_lane(p, k) for k in range(WHOLE_LANES)])),
        _let(clauses, lambda c: F.concat(*_clause_lanes(c))),
    )


def _lanewise(a: Column, b: Column, sign: int) -> Column:
    def one(x: Column, y: Column, mask: int) -> Column:
        return (x + y * sign).bitwiseAND(mask)

    whole = F.zip_with(F.slice(a, 1, WHOLE_LANES), F.slice(b, 1, WHOLE_LANES), lambda x, y: one(x, y, WHOLE_MASK))
    rest = SIGN_LANES + 1
    counts = F.zip_with(F.slice(a, WHOLE_LANES + 1, rest), F.slice(b, WHOLE_LANES + 1, rest), lambda x, y: one(x, y, COUNT_MASK))
    return F.concat(whole, counts)


def insert(vector: Column, paragraphs: Column) -> Column:
    """The vector of a text after adding the paragraphs that have vector ``paragraphs``."""
    return _lanewise(vector, paragraphs, 1)


def delete(vector: Column, paragraphs: Column) -> Column:
    """The vector of a text after taking away the paragraphs that have vector ``paragraphs``."""
    return _lanewise(vector, paragraphs, -1)


def fingerprint(vector: Column) -> Column:
    """The vector as lower-case hexadecimal text."""
    digits = lambda values, n: F.array_join(F.transform(values, lambda v: F.lpad(F.hex(v), n, "0")), "")
    return F.lower(F.concat(digits(F.slice(vector, 1, WHOLE_LANES), 8), digits(F.slice(vector, WHOLE_LANES + 1, SIGN_LANES + 1), 6)))


def likeness(a: Column, b: Column) -> Column:
    """About the share of clauses that two texts have in common, from 0 to 1; 1 for equal vectors.

    With ``x`` and ``y`` the sums of signs in each lane, the estimate is
    ``2 * sum(x * y) / (sum(x * x) + sum(y * y))``, cut off at 0. Its error is about 0.15.
    """
    signs = lambda v: F.transform(F.slice(v, WHOLE_LANES + 2, SIGN_LANES), lambda c: (c * 2 - F.element_at(v, WHOLE_LANES + 1)).cast("double"))

    def estimate(pair: Column) -> Column:
        zero = F.lit(0.0)
        product = F.aggregate(F.zip_with(pair["x"], pair["y"], lambda x, y: x * y), zero, lambda t, v: t + v)
        squares = F.aggregate(F.zip_with(pair["x"], pair["y"], lambda x, y: x * x + y * y), zero, lambda t, v: t + v)
        return F.when(squares > 0, F.greatest(zero, 2 * product / squares)).otherwise(zero)

    return F.when(a == b, F.lit(1.0)).otherwise(_let(F.struct(signs(a).alias("x"), signs(b).alias("y")), estimate))
