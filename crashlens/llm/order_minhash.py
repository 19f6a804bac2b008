"""Order min-hash: fingerprints whose likeness follows the edit distance of texts.

A text is read in pieces of up to four characters that start anew at each word; runs of
three pieces are its k-mers.  Equal k-mers are numbered by occurrence, so each is distinct.
A hash deals them into slots, and in each slot the two least are put back into text order
and hashed together.  Two texts agree in a slot only if they share both k-mers in the same
order, which moved or repeated passages don't imitate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.llm.common import let

SLOTS = 64
_PLACE = 26  # bits for a k-mer's place in its text
_SLOT = 6


def order_minhash(text: Column) -> Column:
    """An array of ``SLOTS`` numbers from 1 to 65,535, with 0 in slots that no k-mer fell into.

    Equal texts have equal arrays.  Null, empty and blank texts have zeros alone.
    """
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]{1,4}"), F.lit(0))

    def kmers(p: Column) -> Column:
        # The hash's upper bits and the place share a number, so that sorting brings equals together in text order.
        return F.sort_array(
            F.transform(
                p,
                lambda x, i: F.shiftleft(F.xxhash64(x, F.get(p, i + 1), F.get(p, i + 2)), _PLACE).bitwiseOR(i.cast("long")),
            )
        )

    def numbered(kmer: Column) -> Column:
        def key(j: Column) -> Column:
            return F.shiftright(F.get(kmer, j), _PLACE)

        def from_runs(first: Column) -> Column:
            """One sortable number per k-mer: slot, hash with its occurrence, place."""

            def run(start: Column, r: Column) -> Column:
                end = F.coalesce(F.get(first, r + 1), F.size(kmer)) - 1
                return F.transform(F.sequence(start, end), lambda j: number(j, j - start))

            return F.sort_array(F.flatten(F.transform(first, run)))

        def number(j: Column, occurrence: Column) -> Column:
            place = F.get(kmer, j).bitwiseAND(F.lit((1 << _PLACE) - 1))
            hashed = F.shiftleft(F.xxhash64(key(j), occurrence), _PLACE)
            return F.shiftrightunsigned(hashed, 1).bitwiseAND(F.lit(~((1 << _PLACE) - 1))).bitwiseOR(place)

        starts = F.filter(
            F.sequence(F.lit(0), F.size(kmer) - 1), lambda j: F.when(j == 0, True).otherwise(key(j) != key(j - 1))
        )
        return let(starts, from_runs)

    def slots(least: Column) -> Column:
        def slot(j: Column) -> Column:
            return F.shiftright(F.get(least, j), 63 - _SLOT).cast("int")

        def chosen(j: Column) -> Column:
            a, b = F.get(least, j), F.get(least, j + 1)
            b = F.when(slot(j + 1) == slot(j), b)
            place = F.lit((1 << _PLACE) - 1)
            forward = b.isNull() | (a.bitwiseAND(place) < b.bitwiseAND(place))
            a, b = F.shiftright(a, _PLACE), F.shiftright(b, _PLACE)
            value = F.when(forward, F.xxhash64(a, b)).otherwise(F.xxhash64(b, a))
            return F.struct(slot(j).alias("slot"), (F.pmod(value, F.lit(65535)) + 1).cast("int").alias("value"))

        starts = F.filter(
            F.sequence(F.lit(0), F.size(least) - 1), lambda j: F.when(j == 0, True).otherwise(slot(j) != slot(j - 1))
        )

        def spread(found: Column) -> Column:
            by_slot = F.map_from_entries(found)
            return let(by_slot, lambda m: F.transform(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda s: F.coalesce(m[s], F.lit(0))))

        return let(F.transform(starts, chosen), spread)

    nothing = F.array_repeat(F.lit(0), SLOTS)
    return let(pieces, lambda p: F.when(F.size(p) > 0, let(let(kmers(p), numbered), slots)).otherwise(nothing))


def likeness(a: Column, b: Column) -> Column:
    """How much two texts have in common, 0 to 1; 1 for two empty ones.

    A slot agrees if two k-mers do, so the share of agreeing slots, among those that either
    text fills, is about the square of what the texts share: this is its root.
    """
    both = F.zip_with(a, b, lambda x, y: F.when((x == 0) & (y == 0), None).otherwise((x == y).cast("int")))
    filled = F.filter(both, lambda x: x.isNotNull())
    return let(
        filled,
        lambda f: F.when(F.size(f) == 0, 1.0).otherwise(F.sqrt(F.aggregate(f, F.lit(0), lambda n, x: n + x) / F.size(f))),
    )


def written(fingerprint: Column) -> Column:
    """Four hexadecimal digits per slot."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 4, "0")), "")
