"""Document fingerprints: one-permutation MinHash with optimal densification and packed bits.

Every shingle of five words is hashed once. The top bits of the hash name one of 128 bins
and each bin keeps its least hash. An empty bin copies the bin that comes first in its own
fixed order of the bins (the same order for every document), which keeps the chance that
two documents agree in a bin equal to the Jaccard similarity of their shingle sets. The
lowest eight bits of each bin are stored, eight bins to a long; chance agreement of the
bits (1 in 256) is taken out when fingerprints are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.pinning import pin_columns
from quarry.llm.common import WORD

SHINGLE_WORDS = 5
BINS, BITS = 128, 8
PER_LONG = 64 // BITS
VALUE_BITS = 56                      # 63-bit hashes: 7 bits of bin, 56 bits of value
EMPTY = (1 << VALUE_BITS) - 1        # sorts after every value of its bin
TRIES = 8
LOWEST_BITS = 0x0101010101010101     # the lowest bit of each packed bin


def _shingle_hashes(words: Column) -> Column:
    """63-bit hashes of all runs of five words; of all words at once if there are fewer."""
    mask = F.lit((1 << 63) - 1)
    # get() reads one element; slice() would copy the whole array for every shingle.
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS), lambda i: F.xxhash64(
        *(F.get(words, i + k) for k in range(SHINGLE_WORDS))).bitwiseAND(mask))
    return F.when(F.size(words) >= SHINGLE_WORDS, runs).otherwise(
        F.array(F.xxhash64(words).bitwiseAND(mask)))


def _least_per_bin(hashes: Column) -> Column:
    """All bins' least hashes in bin order, from sorted ``hashes`` that hold each bin's EMPTY."""
    bin_of = lambda x: F.shiftright(x, VALUE_BITS)
    return F.filter(hashes, lambda x, i: (i == 0) | (bin_of(x) != bin_of(
        F.get(hashes, F.greatest(i - 1, F.lit(0))))))


def _filled(bins: Column, taken: Column) -> Column:
    """``bins`` with each empty one replaced by the first non-empty one in its own order.

    The order is a few hashed bins first (nearly always enough), then all by hash;
    ``taken`` holds the non-empty bins.
    """
    value = lambda x: F.nullif(x, x.bitwiseOR(F.lit(EMPTY)))  # null for an empty bin

    def donor(i: Column) -> Column:
        tries = [value(F.get(bins, F.pmod(F.hash(i, F.lit(t)), F.lit(BINS))))
                 for t in range(TRIES)]
        rest = F.array_min(F.transform(taken, lambda x: F.struct(
            F.xxhash64(i, F.shiftright(x, VALUE_BITS)).alias("order"), x.alias("least"))))
        return F.coalesce(*tries, rest["least"])

    return F.transform(bins, lambda x, i: F.when(
        x.bitwiseAND(F.lit(EMPTY)) == EMPTY, donor(i)).otherwise(x))


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with the column ``name``: the fingerprint of column ``text`` as 16 longs.

    Texts of fewer than five words count as one shingle of all their words. Null texts and
    texts without a word have an empty array.
    """
    w, h, b, t = (f"_{name}_{x}" for x in ("words", "hashes", "bins", "taken"))
    out = pin_columns(docs, **{w: F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")),
                                                       F.lit(WORD), F.lit(0))})
    ends = F.array(*(F.lit((i << VALUE_BITS) | EMPTY) for i in range(BINS)))
    out = pin_columns(out, **{h: F.sort_array(F.concat(_shingle_hashes(F.col(w)), ends))})
    out = pin_columns(out, **{b: _least_per_bin(F.col(h))})
    out = pin_columns(out, **{t: F.filter(b, lambda x: x.bitwiseAND(F.lit(EMPTY)) != EMPTY)})
    out = pin_columns(out, **{b + "_full": _filled(F.col(b), F.col(t))})
    low = lambda i: F.get(F.col(b + "_full"), F.lit(i)).bitwiseAND(F.lit((1 << BITS) - 1))
    packed = F.array(*(reduce(Column.bitwiseOR, (
        F.shiftleft(low(first + i), BITS * (PER_LONG - 1 - i)) for i in range(PER_LONG)))
        for first in range(0, BINS, PER_LONG)))
    out = pin_columns(out, **{name: F.when(F.size(w) > 0, packed).otherwise(
        F.array().cast("array<bigint>"))})
    return out.drop(w, h, b, t, b + "_full")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the texts of two fingerprints.

    Two empty fingerprints are alike (1); an empty one is unlike any other (0).
    """
    def differing(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        for shift in (4, 2, 1):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        return F.bit_count(bits.bitwiseAND(F.lit(LOWEST_BITS)))

    apart = F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda acc, x: acc + x)
    chance = 1 / 2 ** BITS
    unbiased = (1 - apart / F.lit(BINS) - chance) / (1 - chance)
    return (F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0)
            .when((F.size(a) == 0) | (F.size(b) == 0), 0.0)
            .otherwise(F.greatest(F.lit(0.0), unbiased)))


def fingerprint_text(fingerprint: Column) -> Column:
    """The packed longs as one string of hexadecimal digits, two digits for each bin."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), "")
