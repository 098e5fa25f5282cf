"""Even shards by histogram sort: count below probes, refine them, exchange once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from analogcast.llm.common import new_folder, saved

# A key's upper bits come from the text, so that equal texts lie together, and the
# lower ones from the id, so that even one huge group of copies can be divided.
TEXT_BITS, ID_BITS = 40, 22
PROBES = 256
# Deviation of a splitter, as a share of a shard, at which copies are still kept together.
TOLERANCE = 0.002
SLICES = 256


def find_splitters(sizes: DataFrame, shards: int, tolerance: float = TOLERANCE,
                   probes: int = PROBES) -> list[int]:
    """Keys that divide the rows ``(key, size)`` into shards of near equal total size.

    Each round counts the exact bytes between evenly spaced probes, in all
    partitions at once, and moves every splitter's bounds to the probes around
    its target. A splitter settles at a probe within the tolerance, or where
    one row or one key is left between two probes. The driver sees at most
    ``probes`` sums for each splitter.
    """
    top = 1 << TEXT_BITS + ID_BITS
    total = sizes.agg(F.sum("size")).first()[0] or 0
    settled = dict.fromkeys(range(1, shards), top)
    # Per splitter: the bounds of its key and the bytes below them.
    open_bounds = {i: (0, top, 0) for i in settled} if total else {}
    while open_bounds:
        ranges = {(low, high) for low, high, _ in open_bounds.values()}
        cells = [F.when((F.col("key") >= low) & (F.col("key") < high),
                        F.struct(F.lit(low).cast("long").alias("low"),
                                 F.expr(f"(key - {low}L) div {-(-(high - low) // probes)}L").alias("cell")))
                 for low, high in ranges]
        counts = {(r["at"]["low"], r["at"]["cell"]): (r["bytes"], r["n"]) for r in
                  sizes.select(F.coalesce(*cells).alias("at"), "size").where("at is not null").groupBy("at")
                  .agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()}
        for i, (low, high, before) in list(open_bounds.items()):
            target, step, cell = total * i / shards, -(-(high - low) // probes), 0
            size, n = counts.get((low, cell), (0, 0))
            while before + size < target and low + (cell + 1) * step < high:
                before, cell = before + size, cell + 1
                size, n = counts.get((low, cell), (0, 0))
            left, right = low + cell * step, min(high, low + (cell + 1) * step)
            off, key = min((target - before, left), (before + size - target, right))
            if off <= tolerance * total / shards or step == 1 or n <= 1:
                settled[i] = key
                del open_bounds[i]
            else:
                open_bounds[i] = (left, right, before)
    return [settled[i] for i in range(1, shards)]


def shard_documents(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text",
                    tolerance: float = TOLERANCE, path: str | None = None) -> DataFrame:
    """Write every document, whole, into one of ``shards`` shards of near equal size in bytes.

    The shards are the folders ``shard=0``, ``shard=1`` and so on of a Parquet table
    at ``path``, which must not exist yet; by default it is a new one in the shared
    folder. Returns that table: all columns of ``docs`` with ``shard`` and ``slot``,
    the document's place in its shard, without gaps from 0, and of the text as
    written its ``size`` (UTF-8 bytes plus one) and ``text_crc32``. Equal texts share
    a shard unless their group lies across a splitter and is larger than the tolerance.

    Null texts have size 1 and lie with the empty ones. Repeated rows get slots
    of their own. An empty table gives an empty result, and columns of ``docs``
    named like a new one are replaced. ``docs`` is read twice, for the splitters and
    for the exchange, so it must give the same rows each time.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = (F.octet_length(text) + 1).cast("long")

    def bits(of, n: int):
        return F.xxhash64(of).bitwiseAND(F.lit((1 << n) - 1))
    keyed = docs.drop("size", "text_crc32", "shard", "slot").withColumn(
        "_key", F.shiftleft(bits(text, TEXT_BITS), ID_BITS).bitwiseOR(bits(F.col(id_col), ID_BITS)))
    small = saved(keyed.select(F.col("_key"), size.alias("size")), "sizes")
    splitters = find_splitters(small.select(F.col("_key").alias("key"), "size"), shards, tolerance)

    def placed(rows: DataFrame) -> DataFrame:
        shard = sum(((F.col("_key") >= s).cast("int") for s in splitters), F.lit(0))
        return rows.withColumn("shard", shard).withColumn("_slice", F.col("_key").bitwiseAND(F.lit(SLICES - 1)))
    # Slots: number the rows in slices of each shard, then add the slices before. The
    # numbering deals the documents by shard and slice, which is their only exchange.
    slices = placed(small).groupBy("shard", "_slice").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select("shard", "_slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy("shard", "_slice").orderBy("_key", id_col))
    whole = (placed(keyed).withColumn("_number", number).join(F.broadcast(offsets), ["shard", "_slice"])
             .withColumn("slot", (F.col("_before") + F.col("_number") - 1).cast("long"))
             .drop("_key", "_slice", "_before", "_number"))
    path = path or new_folder(docs.sparkSession, "shards")
    whole.write.partitionBy("shard").parquet(path)
    written = docs.sparkSession.read.schema(whole.schema).parquet(path)
    return written.withColumns({"size": size, "text_crc32": F.crc32(text)})
