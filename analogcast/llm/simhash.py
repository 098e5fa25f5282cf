"""Near-duplicate documents by SimHash fingerprints and a segment-popcount grid.

The fingerprint's 64 bits form 16 segments. Their bit counts place it in a grid
of 16 dimensions, where the Manhattan distance of two fingerprints never exceeds
the number of bits in which they differ. Each fingerprint is entered in its own
cell and in the 32 next to it: two at a Manhattan distance of 2 or less share a
cell, and only those are compared bit by bit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from analogcast.llm.common import add_columns, as_bytes, saved
from analogcast.llm.components import components

SEED = 42
# Cells with more distinct fingerprints than this are linked through one-bit changes instead.
CROWD = 16


def fingerprint(text: bytes, shingle: int) -> int:
    """Signed 64-bit SimHash: bits set in over half the hashes of the word shingles.

    A text with fewer words than ``shingle`` is one shingle; one without words
    has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED)
                       for a, b in zip(starts, ends[min(shingle, len(words)) - 1:].tolist())], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, text_col: str = "text", shingle: int = 3,
                      name: str = "_bits", keep_text: bool = True) -> DataFrame:
    """Add the fingerprint of every text as a signed long; null counts as empty."""
    def make():
        return lambda batch: {name: [fingerprint(t, shingle) for t in as_bytes(batch.column(text_col))]}
    return add_columns(docs, text_col, {name: "long"}, make, keep_text)


def _segment_counts(bits: Column) -> Column:
    """The 16 segments' bit counts, packed four bits each into a long."""
    ones = F.lit(0x1111111111111111)
    return sum((F.shiftrightunsigned(bits, i).bitwiseAND(ones) for i in range(1, 4)),
               bits.bitwiseAND(ones))


def _signed(n: int) -> int:
    return (n + (1 << 63)) % (1 << 64) - (1 << 63)


def near_links(prints: DataFrame, max_bits: int = 2, crowd: int = CROWD) -> DataFrame:
    """Pairs ``(a, b)`` that link all distinct fingerprints ``f`` differing in 1 or 2 bits.

    In cells of up to ``crowd`` fingerprints every pair is compared. Those in
    fuller cells are entered under themselves and their 64 one-bit changes, and
    all under one key (65 at most, all within 2 bits of each other) are linked
    to the least: the same classes without comparing all pairs of a crowd.
    """
    steps = [0] + [s * (1 << 4 * i) for i in range(16) for s in (1, -1)]
    cells = (prints.withColumn("at", _segment_counts(F.col("f")))
             .select("f", F.explode(F.array(*[F.col("at") + F.lit(s) for s in steps])).alias("cell"))
             .repartition("cell"))
    sizes = cells.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    shared = cells.join(sizes, "cell")
    few = shared.where(F.col("n") <= crowd)
    pairs = (few.select("cell", F.col("f").alias("a"))
             .join(few.select("cell", F.col("f").alias("b")), "cell")
             .where((F.col("a") < F.col("b"))
                    & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
             .select("a", "b"))
    changes = F.array(F.col("f"), *[F.col("f").bitwiseXOR(F.lit(_signed(1 << i))) for i in range(64)])
    full = shared.where(F.col("n") > crowd).select("f").distinct()
    near = full.select("f", F.explode(changes).alias("key"))
    if max_bits == 1:
        least = full.select(F.col("f").alias("key"), F.col("f").alias("a"))
    else:
        least = near.groupBy("key").agg(F.min("f").alias("a"), F.max("f").alias("z")).where("a < z")
    starred = near.join(least, "key").where("f > a").select("a", F.col("f").alias("b"))
    return pairs.union(starred).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_bits: int = 2, keep_text: bool = True) -> DataFrame:
    """Add ``fingerprint`` (hex) and ``component_id``, the least id of each document's class.

    Two documents are linked if their fingerprints differ in at most ``max_bits``
    bits (1 or 2); a class is everything that links reach. Empty and null texts
    share fingerprint zero and so a class. Equal fingerprints are folded to one
    row before any comparison, so thousands of copies cost as much as one. Rows
    without an id take the class of their fingerprint, null if no row there has
    an id. An empty table gives an empty result; columns of ``docs`` named like
    a new one are replaced.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits is 1 or 2: the grid finds no wider links")
    docs = docs.drop("fingerprint", "component_id")
    marked = with_fingerprints(docs, text_col, shingle, keep_text=keep_text)
    narrow = with_fingerprints(docs.select(id_col, text_col), text_col, shingle, keep_text=False)
    if not keep_text:
        marked = narrow = saved(marked, "fingerprints")
    prints = saved(narrow.groupBy(F.col("_bits").alias("f")).agg(F.min(id_col).alias("least")), "prints")
    links = near_links(prints.where("least is not null").select("f"), max_bits)
    ids = [prints.select(F.col("f").alias(c), F.col("least").alias(f"id_{c}")) for c in "ab"]
    linked = links.join(ids[0], "a").join(ids[1], "b").select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    roots = components(linked).select(F.col("node").alias("least"), "root")
    classes = (prints.join(roots, "least", "left")
               .select(F.col("f").alias("_bits"), F.coalesce("root", "least").alias("component_id")))
    return (marked.join(classes, "_bits")
            .withColumn("fingerprint", F.lower(F.lpad(F.hex("_bits"), 16, "0")))
            .select(*[c for c in marked.columns if c != "_bits"], "fingerprint", "component_id"))
