"""Token counts from a digest cache that encodes each distinct text once."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from analogcast.llm.common import as_bytes, chunks, new_folder, tidy

# SentencePiece writes spaces as this mark, so both count the same in a text.
MARK = "▁"


def _piece_counter(model: bytes) -> Callable[[list[str]], list[int]]:
    import sentencepiece
    coder = sentencepiece.SentencePieceProcessor(model_proto=model)
    return lambda texts: [len(x) for x in coder.encode(texts, num_threads=1)]


def _json_counter(model: bytes) -> Callable[[list[str]], list[int]]:
    from tokenizers import Tokenizer
    coder = Tokenizer.from_buffer(model)
    coder.no_truncation()
    coder.no_padding()
    return lambda texts: [len(x.ids) for x in coder.encode_batch(texts, add_special_tokens=False)]


def counter(model: bytes, kind: str) -> Callable[[list[str]], list[int]]:
    """The counting function for the content of a ``.model`` or ``.json`` file."""
    return {"model": _piece_counter, "json": _json_counter}[kind](model)


def _distinct_here(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave one row per digest of a partition, so that copies never travel together."""
    seen: set[bytes] = set()
    for batch in batches:
        fresh = []
        for i, digest in enumerate(batch.column("digest").to_pylist()):
            if digest not in seen:
                seen.add(digest)
                fresh.append(i)
        yield batch.take(pa.array(fresh, pa.int64()))


def read_cache(docs: DataFrame, path: str) -> DataFrame:
    """The stored ``(tokenizer, digest, n_tokens)`` rows; none if nothing is stored yet."""
    schema = "tokenizer string, digest binary, n_tokens long"
    try:
        return docs.sparkSession.read.schema(schema).parquet(path)
    except AnalysisException:
        return docs.sparkSession.createDataFrame([], schema)


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str | None = None,
                 text_col: str = "text") -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` to every document, and leave its text out.

    Counts are kept under the digests of the normalised text and of the
    tokenizer file in the table ``cache``. Texts found there are not encoded
    again; of the others each distinct one is encoded once and appended. Without
    ``cache`` a new one serves this call alone. Two runs may append the same
    text at once: their counts agree and are read as one.

    Null counts as an empty text, which has no tokens. Copies share a count; an
    empty table gives an empty result; columns of ``docs`` named like a new one
    are replaced.
    """
    cache = cache or new_folder(docs.sparkSession, "token-counts")
    kind = tokenizer_file.rsplit(".", 1)[-1]
    with open(tokenizer_file, "rb") as f:
        model = f.read()
    version = hashlib.sha256(model).hexdigest()
    text = F.coalesce(F.col(text_col), F.lit(""))
    if kind == "model":
        text = F.translate(text, MARK, " ")
    keyed = docs.drop("n_bytes", "n_tokens").withColumn("_text", text)
    keyed = keyed.withColumn("_digest", F.unhex(F.sha2(F.col("_text"), 256)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, seen = counter(model, kind), set()
        for batch in chunks(batches, "text"):
            new = {d: t for d, t in zip(batch.column("digest").to_pylist(), as_bytes(batch.column("text")))
                   if d not in seen}
            seen |= new.keys()
            counts = count([t.decode("utf-8", "replace") for t in new.values()])
            yield pa.RecordBatch.from_arrays(
                [pa.array([version] * len(new), pa.string()), pa.array(new, pa.binary()),
                 pa.array(counts, pa.int64())], names=["tokenizer", "digest", "n_tokens"])

    stored = read_cache(docs, cache).where(F.col("tokenizer") == version)
    texts = keyed.select(F.col("_digest").alias("digest"), F.col("_text").alias("text"))
    misses = (texts.mapInArrow(tidy(_distinct_here), "digest binary, text string").repartition("digest")
              .join(stored.select("digest"), "digest", "left_anti").select("digest", "text"))
    misses.mapInArrow(tidy(encode), "tokenizer string, digest binary, n_tokens long").write.mode("append").parquet(cache)
    counts = (read_cache(docs, cache).where(F.col("tokenizer") == version)
              .groupBy(F.col("digest").alias("_digest")).agg(F.max("n_tokens").alias("n_tokens")))
    return (keyed.withColumn("n_bytes", F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long"))
            .drop("_text", text_col).join(counts, "_digest").drop("_digest"))
