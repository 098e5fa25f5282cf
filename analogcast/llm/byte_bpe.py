"""Byte-level BPE in DuckDB: recursive queries merge, ordered aggregation decodes.

Spark deals out the texts; in each task an in-process DuckDB holds the merge
table. A batch's distinct pieces become rows of token and position, a recursive
query contracts each piece's leftmost pair of least rank until none is left, and
ordered aggregation puts tokens and decoded bytes together again.
"""

from __future__ import annotations

import base64
import heapq
import itertools

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from analogcast.llm.common import add_columns, as_bytes

PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Pieces whose tokens a task remembers, bytes of text it codes at once, and pieces
# that one query merges.
REMEMBERED = 400_000
CHUNK = 700_000
PER_QUERY = 16_000
# A round of the query touches all tokens of a piece, so longer pieces are merged by a heap.
LONG_PIECE = 500

# `pairs` holds every way to make a token from two others, so that a join finds
# what may be merged. `best` packs the least rank of a piece and its leftmost
# place. A round replaces the token there, drops the one after it and looks for
# the next best; a piece without one is finished.
_MERGE = """
WITH RECURSIVE parts(piece, place, token, before, best) AS (
  SELECT piece, place, token, NULL::INT, -1::BIGINT FROM letters
  UNION ALL
  (WITH moved AS MATERIALIZED (
     SELECT piece, place, token, lag(place) OVER w AS before,
            CASE WHEN lead(piece) OVER w = piece THEN lead(token) OVER w END AS after
     FROM (SELECT piece, place,
                  CASE WHEN place = best & 4294967295 THEN (best >> 32)::INT ELSE token END AS token
           FROM parts
           WHERE best IS NOT NULL AND (best = -1 OR before IS DISTINCT FROM best & 4294967295))
     WINDOW w AS (ORDER BY place)),
   leasts AS (
     SELECT piece, min(rank::BIGINT << 32 | place) AS best
     FROM moved JOIN pairs ON first = token AND second = after GROUP BY piece)
   SELECT piece, place, token, before, best FROM moved LEFT JOIN leasts USING (piece))
)
SELECT piece, list(token ORDER BY place) AS tokens FROM parts WHERE best IS NULL GROUP BY piece
"""


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Tokens and ranks from the content of a ``.tiktoken`` file."""
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}


def merge_long(data: bytes, letters: list[int], pairs: dict[tuple[int, int], int]) -> tuple[int, ...]:
    """Contract the leftmost pair of least rank until none is left, as the query does, for one long piece."""
    tokens = [letters[b] for b in data]
    before, after = list(range(-1, len(tokens) - 1)), [*range(1, len(tokens)), -1]
    heap = [(rank, i) for i, pair in enumerate(zip(tokens, tokens[1:])) if (rank := pairs.get(pair)) is not None]
    heapq.heapify(heap)
    while heap:
        rank, i = heapq.heappop(heap)
        j = after[i]
        if tokens[i] < 0 or j < 0 or pairs.get((tokens[i], tokens[j])) != rank:
            continue  # one of the two has been contracted since
        tokens[i], tokens[j], after[i] = rank, -1, after[j]
        if after[j] >= 0:
            before[after[j]] = i
        for left, right in ((before[i], i), (i, after[i])):
            if left >= 0 and right >= 0 and (new := pairs.get((tokens[left], tokens[right]))) is not None:
                heapq.heappush(heap, (new, left))
    return tuple(t for t in tokens if t >= 0)


class Coder:
    """Encodes and decodes texts with one rank table and split pattern."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.letters = np.array([ranks[bytes([b])] for b in range(256)], "i4")
        self.split = regex.compile(pattern).findall
        self.known: dict[str, tuple[int, ...]] = {}
        pairs = [(a, b, rank) for token, rank in ranks.items() for i in range(1, len(token))
                 if (a := ranks.get(token[:i])) is not None and (b := ranks.get(token[i:])) is not None]
        self.merges = {(a, b): rank for a, b, rank in pairs}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB", "temp_directory": ""})
        first, second, rank = (pa.array(x, pa.int32()) for x in zip(*pairs)) if pairs else [pa.array([], pa.int32())] * 3
        self._table("pairs", first=first, second=second, rank=rank)
        self._table("vocabulary", token=pa.array(ranks.values(), pa.int32()), bytes=pa.array([t.decode("latin-1") for t in ranks]))

    def _table(self, name: str, **columns: pa.Array) -> None:
        self.db.register("incoming", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM incoming")
        self.db.unregister("incoming")

    def _learn(self, pieces: list[str]) -> None:
        """Merge new pieces; one that is a token as a whole needs no merging."""
        coded = [p.encode() for p in pieces]
        for piece, data in zip(pieces, coded):
            if data in self.ranks:
                self.known[piece] = (self.ranks[data],)
            elif len(data) > LONG_PIECE:
                self.known[piece] = merge_long(data, self.letters.tolist(), self.merges)
        left = [(p, d) for p, d in zip(pieces, coded) if p not in self.known]
        start = 0
        while start < len(left):
            end, size = start, 0
            while end < len(left) and (end == start or size < 8 * PER_QUERY):
                size += len(left[end][1])
                end += 1
            some = left[start:end]
            data = np.frombuffer(b"".join(d for _, d in some), np.uint8)
            self._table("letters", token=pa.array(self.letters[data]), place=pa.array(np.arange(len(data), dtype="i4")),
                        piece=pa.array(np.repeat(np.arange(len(some), dtype="i4"), [len(d) for _, d in some])))
            for i, tokens in self.db.execute(_MERGE).fetchall():
                self.known[some[i][0]] = tuple(tokens)
            start = end

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of every text."""
        split = [self.split(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn(list(set().union(*split) - self.known.keys()))
        known = self.known.__getitem__
        return [list(itertools.chain.from_iterable(map(known, pieces))) for pieces in split]

    def decode(self, ids: list[list[int]]) -> list[bytes]:
        """Bytes of every list of token ids."""
        tokens = np.fromiter(itertools.chain.from_iterable(ids), "i4")
        self._table("ids", token=pa.array(tokens), place=pa.array(np.arange(len(tokens), dtype="i4")),
                    text=pa.array(np.repeat(np.arange(len(ids), dtype="i4"), list(map(len, ids)))))
        out = [b""] * len(ids)
        for i, data in self.db.execute(
                "SELECT text, string_agg(bytes, '' ORDER BY place) FROM ids "
                "JOIN vocabulary USING (token) GROUP BY text").fetchall():
            out[i] = data.encode("latin-1")
        return out


def encode_texts(docs: DataFrame, ranks_file: str, text_col: str = "text", pattern: str = PATTERN,
                 keep_text: bool = True) -> DataFrame:
    """Encode every document and decode its ids again.

    New columns: ``token_ids``, ``token_bytes`` (the ids as little-endian 32-bit
    integers) and ``decoded`` (the bytes that the ids stand for).

    ``ranks_file`` is a ``.tiktoken`` file that the driver reads; its content,
    about a megabyte, goes to the tasks. Null and empty texts have no tokens.
    Strings that look like special tokens are ordinary text. Rows are coded
    alone, so repeated rows and empty tables need no care; columns of ``docs``
    named like a new one are replaced.
    """
    with open(ranks_file, "rb") as f:
        lines = f.read()

    def make():
        own = Coder(parse_ranks(lines), pattern)

        def compute(batch: pa.RecordBatch) -> dict[str, object]:
            ids = own.encode([t.decode("utf-8", "replace") for t in as_bytes(batch.column(text_col))])
            return {"token_ids": ids, "token_bytes": [np.array(x, "<u4").tobytes() for x in ids],
                    "decoded": own.decode(ids)}
        return compute

    columns = {"token_ids": "array<int>", "token_bytes": "binary", "decoded": "binary"}
    return add_columns(docs, text_col, columns, make, keep_text, CHUNK)
