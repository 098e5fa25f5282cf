"""Removal of long repeated passages with run-length indexes of suffix order.

A passage that occurs twice is found in three steps:

1. Every window of ``length`` bytes is filed under the least hash of the short
   strings in it. Equal windows meet under one key, and neighbouring windows
   mostly share theirs, so a text becomes a few hundred *stretches* of windows.
2. Equal stretches are folded to one with a count. Under keys with several
   different stretches, a run-length index is built over them: their
   Burrows-Wheeler transform is cut into runs of equal bytes, and the longest
   match with the row before or after is stored at the ends of runs only.
3. Streaming through the text, the match length at each byte follows from the
   last stored one. Windows that match in full are marked as repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from analogcast.llm.common import CHUNK_BYTES, add_columns, as_bytes, chunks, merged, saved, tidy
from analogcast.llm.suffixes import Hashes, sorted_suffixes

GRAM = 16
# Bytes of stretches that one index covers; a key with more is compared window by window.
INDEX_BYTES = 900_000


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    have = 1
    while 2 * have <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    more = width - have
    return np.minimum(values[:len(values) - more], values[more:])


def stretches(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Stretches of windows as arrays: text number, start in it, windows, key, digest, own.

    ``own`` marks stretches in which the least short string occurs twice: only
    those can hold two equal windows themselves, as repeated phrases do.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    long = np.flatnonzero(sizes >= length)
    if not len(long):
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    data = b"".join(texts[i] for i in long)
    first = np.r_[0, np.cumsum(sizes[long])]
    hashes = Hashes(data)
    n = len(data) - GRAM + 1
    grams, width = hashes.of(slice(0, n), slice(GRAM, None)), length - GRAM + 1
    keys = _sliding_min(grams, width)
    edge = np.full(width - 1, ~np.uint64(0))
    least = np.flatnonzero(grams == ~_sliding_min(np.r_[edge, ~keys, edge], width))
    twins = np.r_[0, np.cumsum(grams[least[1:]] == grams[least[:-1]])]
    new = np.r_[True, keys[1:] != keys[:-1]]
    stops = first[1:] - length + 1
    new[first[:-1]] = True
    new[stops[stops < len(new)]] = True
    start = np.flatnonzero(new)
    end = np.r_[start[1:], len(keys)]
    text = np.searchsorted(first, start, "right") - 1
    inside = start < stops[text]
    start, end, text = start[inside], end[inside], text[inside]
    digest = hashes.of(start, end + length - 1)
    own = (twins[np.searchsorted(least, end + width - 1) - 1] > twins[np.searchsorted(least, start)])
    return (long[text], start - first[text], end - start, keys[start].view(np.int64),
            digest.view(np.int64), own.astype(bool))


def match_lengths(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the joined strings, the longest match that starts there and elsewhere.

    Matches end with their string. Returns the lengths and the strings' starts.
    """
    sizes = np.array([len(s) for s in strings], np.int64)
    starts = np.r_[0, np.cumsum(sizes + 1)]
    n = int(starts[-1])
    text = np.zeros(n, np.int64)
    ends = starts[1:] - 1
    inside = np.ones(n, bool)
    inside[ends] = False
    text[inside] = np.frombuffer(b"".join(strings), np.uint8) + np.int64(len(strings))
    text[ends] = np.arange(len(strings))  # every end is a letter of its own, below all bytes
    order, levels = sorted_suffixes(text)
    # Run ends: rows of the transform whose letter differs from the row before.
    before = text[order - 1]
    cut = np.flatnonzero(before[1:] != before[:-1]) + 1
    a, b = order[cut - 1].copy(), order[cut].copy()
    common = np.zeros(len(cut), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        step, rank = 1 << level, levels[level]
        ok = (np.maximum(a, b) < n) & (rank[np.minimum(a, n - 1)] == rank[np.minimum(b, n - 1)])
        common[ok] += step
        a[ok] += step
        b[ok] += step
    # Stream: a match can only shrink by one per byte until the next stored length.
    reach, place = np.zeros(n, np.int64), np.arange(n)
    np.maximum.at(reach, order[cut - 1], common)
    np.maximum.at(reach, order[cut], common)
    return np.maximum(np.maximum.accumulate(reach + place) - place, 0), starts


def repeated_spans(strings: list[bytes], counts: list[int], length: int) -> list[list[int]]:
    """Bytes of each string that a repeated window covers, as flat ``[start, end, ...]`` lists.

    A string that stands for several equal ones matches its copies in full.
    """
    matched, starts = match_lengths(strings)
    out = []
    for s, n, at in zip(strings, counts, starts.tolist()):
        if n > 1:
            out.append([0, len(s)])
            continue
        windows = np.flatnonzero(matched[at:at + len(s)] >= length)
        out.append(merged(np.stack([windows, windows + length], 1)).ravel().tolist())
    return out


_ROW = ["_r1", "_r2"]
_STRETCH = ["key", "digest", "windows"]


def _filed(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            text, start, windows, key, digest, own = stretches(as_bytes(batch.column("text")), length)
            rows = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).take(rows) for c in _ROW]
                + [pa.array(x, pa.int64()) for x in (start, windows, key, digest)]
                + [pa.array(own, pa.bool_())], names=[*_ROW, "start", "windows", "key", "digest", "own"])
    return run


def _cut_pieces(length: int):
    """From texts with the list of their wanted stretches to one row per stretch."""
    names = ["key", "digest", "windows", "copies", "crowded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            rows, pieces = [], []
            for text, wanted in zip(as_bytes(batch.column("text")), batch.column("wanted").to_pylist()):
                for w in wanted or ():
                    rows.append(w)
                    pieces.append(text[w["start"]:w["start"] + w["windows"] + length - 1])
            arrays = [pa.array([w[c] for w in rows], pa.bool_() if c == "crowded" else pa.int64())
                      for c in names]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(pieces, pa.binary())], names=[*names, "piece"])
    return run


def _indexed(length: int):
    """Index whole keys, a bounded number of bytes at a time; rows come sorted by key."""
    def mark(rows: list[tuple]) -> pa.RecordBatch:
        spans = repeated_spans([r[4] for r in rows], [r[3] for r in rows], length)
        found = [(r, s) for r, s in zip(rows, spans) if s]
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r, _ in found], pa.int64()) for i in range(3)]
            + [pa.array([s for _, s in found], pa.list_(pa.int64()))], names=[*_STRETCH, "spans"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size = fresh = 0  # fresh: where the last key's rows begin
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in [*_STRETCH, "copies", "piece"])):
                if rows and row[0] != rows[-1][0]:
                    fresh = len(rows)
                rows.append(row)
                size += len(row[4])
                if size > INDEX_BYTES and fresh:
                    yield mark(rows[:fresh])
                    rows = rows[fresh:]
                    size, fresh = sum(len(r[4]) for r in rows), 0
        if rows:
            yield mark(rows)
    return run


def _window_rows(length: int):
    """One row per window of each stretch: where it starts and its digest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "piece", CHUNK_BYTES // 8):
            pieces = as_bytes(batch.column("piece"))
            counts = np.array([len(p) - length + 1 for p in pieces])
            first = np.cumsum([0, *map(len, pieces)])[:-1]
            at = np.concatenate([np.arange(c) for c in counts])
            start = np.repeat(first, counts) + at
            digest = Hashes(b"".join(pieces)).of(start, start + length)
            rows = pa.array(np.repeat(np.arange(len(pieces)), counts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).take(rows) for c in [*_STRETCH, "copies"]]
                + [pa.array(at, pa.int64()), pa.array(digest.view(np.int64))],
                names=[*_STRETCH, "copies", "at", "window"])
    return run


def _spans_by_row(texts: DataFrame, length: int, index_bytes: int) -> DataFrame:
    """``(_r1, _r2, spans)``: repeated spans of every text that has any."""
    stretch = "key long, digest long, windows long"
    filed = saved(texts.mapInArrow(tidy(_filed(length)), f"_r1 long, _r2 int, start long, windows long, "
                                                   f"key long, digest long, own boolean"), "stretches")
    again = (filed.groupBy("key").agg(F.count("*").alias("n"), F.max("own").alias("own"))
             .where("n > 1 or own").select("key"))
    shared = saved(filed.join(again, "key"), "shared-stretches")
    folded = shared.groupBy(*_STRETCH).agg(
        F.count("*").alias("copies"), F.min(F.struct(*_ROW, "start")).alias("first"))
    keys = folded.groupBy("key").agg(F.count("*").alias("kinds"),
                                     F.sum(F.col("windows") + length - 1).alias("bytes"))
    folded = saved(folded.join(keys, "key"), "folded-stretches")
    alone = folded.where("kinds = 1 and copies > 1").select(
        *_STRETCH, F.array(F.lit(0).cast("long"), F.col("windows") + length - 1).alias("spans"))
    wanted = (folded.where("kinds > 1 or copies = 1")
              .select("first.*", *_STRETCH, "copies", (F.col("bytes") > index_bytes).alias("crowded"))
              .groupBy(*_ROW)
              .agg(F.collect_list(F.struct("start", *_STRETCH, "copies", "crowded")).alias("wanted")))
    pieces = (texts.join(wanted, _ROW).select("text", "wanted")
              .mapInArrow(tidy(_cut_pieces(length)), f"{stretch}, copies long, crowded boolean, piece binary")
              .dropDuplicates(_STRETCH))
    pieces = saved(pieces, "pieces")
    indexed = (pieces.where("not crowded").repartition("key").sortWithinPartitions("key")
               .mapInArrow(tidy(_indexed(length)), f"{stretch}, spans array<long>"))
    windows = (pieces.where("crowded").repartition(*_STRETCH)
               .mapInArrow(tidy(_window_rows(length)), f"{stretch}, copies long, at long, window long"))
    twice = windows.groupBy("key", "window").agg(F.sum("copies").alias("n")).where("n > 1")
    by_window = (windows.join(twice, ["key", "window"]).groupBy(*_STRETCH)
                 .agg(F.flatten(F.collect_list(F.array("at", F.col("at") + length))).alias("spans")))
    marks = alone.union(indexed).union(by_window)
    return (shared.join(marks, _STRETCH)
            .select(*_ROW, F.transform("spans", lambda x: x + F.col("start")).alias("spans"))
            .groupBy(*_ROW).agg(F.flatten(F.collect_list("spans")).alias("spans")))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   length: int = 200, index_bytes: int = INDEX_BYTES,
                   keep_text: bool = True) -> DataFrame:
    """Add each text without the bytes that occur again elsewhere, and what was removed.

    A byte goes if it lies in a string of ``length`` bytes that also starts at
    any other place of any text, the same text included. New columns:
    ``kept_bytes`` (binary, since a cut may split a character) and
    ``removed_spans`` (flat ``[start, end, ...]`` byte offsets, disjoint) and, where
    the text is kept, ``kept_text`` without the rests of split characters.

    Null texts count as empty; texts shorter than ``length`` stay whole. Rows
    that repeat, with or without an id, are copies of each other and lose their
    text. An empty table gives an empty result, and columns of ``docs`` named
    like a new one are replaced.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length is at least {2 * GRAM}")
    row = {"_r1": F.xxhash64(id_col, text_col), "_r2": F.hash(text_col, id_col)}
    keyed = docs.drop("kept_bytes", "removed_spans", "kept_text").withColumns(row)
    texts = keyed.select(*_ROW, F.coalesce(text_col, F.lit("")).alias("text"))
    spans = saved(_spans_by_row(texts, length, index_bytes), "spans")

    def make():
        def compute(batch: pa.RecordBatch) -> dict[str, object]:
            kept, removed = [], []
            for text, flat in zip(as_bytes(batch.column(text_col)), batch.column("spans").to_pylist()):
                cuts = merged(np.array(flat or [], np.int64).reshape(-1, 2)).ravel().tolist()
                edges = [0, *cuts, len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append(cuts)
            return {"kept_bytes": kept, "removed_spans": removed,
                    "kept_text": [k.decode("utf-8", "ignore") for k in kept] if keep_text else None}
        return compute

    columns = {"kept_bytes": "binary", "removed_spans": "array<long>"}
    if keep_text:
        columns["kept_text"] = "string"
    joined = keyed.join(spans, _ROW, "left")
    return add_columns(joined, text_col, columns, make, keep_text).drop(*_ROW, "spans")
