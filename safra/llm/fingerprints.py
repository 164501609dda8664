"""Fingerprints that stay alike under small edits: order min-hash signatures.

A text's k-mers are its runs of `KMER_WORDS` words. Equal ones are numbered by their
occurrence in the text, and k-mer and number are hashed together, so that each repetition
counts like a k-mer of its own. The hash's first bits deal them to `BANDS` bands; of
each band the smallest `KEPT` k-mers,
put back in the order of the text, are hashed as one tuple. Changing or moving
a part of a text thus changes only those bands whose smallest k-mers lie there
or change their order, so the share of equal bands follows the edit distance.

Results for odd rows: a null text counts as empty; a text without words has an
empty fingerprint; one with fewer than `KMER_WORDS` words has one k-mer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KMER_WORDS = 3
BANDS = 64
KEPT = 2
#: Low bits of a k-mer's number that hold its place in the text.
PLACE_BITS = 24


def fingerprint(text: Column) -> Column:
    """For each band with a k-mer, in order: two hexadecimal digits for the band, four for its tuple."""
    spaces = " \t\n\x0b\x0c\r"
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(spaces))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))
    return _with(F.transform(words, lambda w: F.xxhash64(w)),
                 lambda hashes: _with(F.sort_array(_kmers(hashes)), lambda ordered: _with(
                     _numbered(ordered), lambda numbered: _with(_smallest(numbered), _tuples))))


def _with(value: Column, use) -> Column:
    """`use(value)`, with `value` computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def _kmers(hashes: Column) -> Column:
    """A number for each k-mer: its hash, then its place."""
    n = F.size(hashes)
    starts = F.slice(hashes, 1, F.greatest(n - (KMER_WORDS - 1), F.least(n, F.lit(1))))
    mask = (1 << PLACE_BITS) - 1
    return F.transform(starts, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, KMER_WORDS)])
                       .bitwiseAND(F.lit(~mask)).bitwiseOR(i.cast("long").bitwiseAND(F.lit(mask))))


def _numbered(ordered: Column) -> Column:
    """The k-mers in order, each after the first of its equals hashed anew with its occurrence."""
    mask = F.lit((1 << PLACE_BITS) - 1)

    def repeats(kmers: Column, kmer: Column, i: Column) -> Column:
        return (i > 0) & (F.shiftright(F.get(kmers, i - 1), PLACE_BITS) == F.shiftright(kmer, PLACE_BITS))

    def hashed(later: Column, opens: Column) -> Column:
        """`later` has the repetitions, `opens` the places in it where another k-mer begins."""
        return F.flatten(F.transform(opens, lambda at, nth: F.transform(
            F.slice(later, at + 1, F.coalesce(F.get(opens, nth + 1), F.size(later)) - at),
            lambda kmer, i: F.xxhash64(F.shiftright(kmer, PLACE_BITS), i + 1)
            .bitwiseAND(F.bitwise_not(mask)).bitwiseOR(kmer.bitwiseAND(mask)))))

    def merged(later: Column) -> Column:
        opens = F.array_compact(F.transform(later, lambda kmer, i: F.when(~repeats(later, kmer, i), i)))
        firsts = F.filter(ordered, lambda kmer, i: ~repeats(ordered, kmer, i))
        return F.when(F.size(later) == 0, ordered).otherwise(
            F.sort_array(F.concat(firsts, _with(opens, lambda at: hashed(later, at)))))
    return _with(F.filter(ordered, lambda kmer, i: repeats(ordered, kmer, i)), merged)


def _band(kmer: Column) -> Column:
    return F.shiftrightunsigned(kmer, 64 - (BANDS - 1).bit_length())


def _smallest(ordered: Column) -> Column:
    """The first `KEPT` k-mers of each band."""
    return F.filter(ordered, lambda kmer, i: (i < KEPT) | (_band(F.get(ordered, i - KEPT)) != _band(kmer)))


def _tuples(kept: Column) -> Column:
    mask = F.lit((1 << PLACE_BITS) - 1)

    def written(kmer: Column, i: Column) -> Column:
        opens = (i == 0) | (_band(F.get(kept, i - 1)) != _band(kmer))
        band = F.filter(F.slice(kept, i + 1, F.lit(KEPT)), lambda k: _band(k) == _band(kmer))
        by_place = F.array_sort(F.transform(band, lambda k: F.struct(
            k.bitwiseAND(mask).alias("place"), F.shiftright(k, PLACE_BITS).alias("kmer"))))
        digits = F.lpad(F.hex(F.xxhash64(by_place["kmer"]).bitwiseAND(0xFFFF)), 4, "0")
        return F.when(opens, F.concat(F.lpad(F.hex(_band(kmer)), 2, "0"), digits))
    return F.lower(F.array_join(F.transform(kept, written), ""))


def likeness(a: Column, b: Column) -> Column:
    """The share of bands, from 0 to 1, on which two fingerprints agree; 1 for two empty ones."""
    bands = [F.regexp_extract_all(x, F.lit("(.{6})"), F.lit(1)) for x in (a, b)]
    most = F.greatest(*[F.size(x) for x in bands])
    return F.when(most == 0, 1.0).otherwise(F.size(F.array_intersect(*bands)) / most)
