"""Benchmark decontamination: find test phrases in training texts and cut them out."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from analogcast.llm.common import add_columns, as_bytes, merged, saved
from analogcast.llm.fm_index import FMIndex
from analogcast.llm.suffixes import Hashes

WINDOW = 10
# Benchmark text sent to the tasks at once; a larger benchmark is searched block by block.
BLOCK_BYTES = 16_000_000

_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


def word_places(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word: runs of letters a-z, digits and non-ASCII bytes."""
    inside = np.r_[False, _IN_WORD[np.frombuffer(data, np.uint8)], False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    return start, end, Hashes(data).of(start, end)


class Phrases:
    """The distinct word windows of a block of benchmark items, ready to search for."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        owners: dict[tuple, set] = defaultdict(set)
        for item, text in items:
            words = word_places(text.lower())[2].tolist()
            for i in range(max(1, len(words) - window + 1) if words else 0):
                owners[tuple(words[i:i + window])].add(item)
        self.owners = [sorted(x for x in o if x is not None) for o in owners.values()]
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.vocabulary = np.unique(np.array([w for p in owners for w in p], np.uint64))
        self.patterns = np.zeros((len(owners), window), np.int64)
        for row, phrase in zip(self.patterns, owners):
            row[-len(phrase):] = np.searchsorted(self.vocabulary, np.array(phrase, np.uint64)) + 1

    def find(self, texts: list[bytes]) -> list[tuple[int, int, list[int], list[str]]]:
        """Per text: words, words hit, flat byte spans of the hits, and the items found.

        The texts are one shard with its own index. It covers the stretches of
        words that all occur in some phrase and that are long enough for one;
        no phrase can lie anywhere else.
        """
        data = b"\0".join(texts).lower()
        first = np.cumsum([0, *(len(t) + 1 for t in texts)])
        start, end, hashes = word_places(data)
        text = np.searchsorted(first, start, "right") - 1
        totals = np.bincount(text, minlength=len(texts)).tolist()
        hit = np.zeros(len(start) + 1, np.int64)
        items: list[set] = [set() for _ in texts]
        if len(start) and len(self.patterns):
            symbol = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
            symbol = np.where(self.vocabulary[symbol] == hashes, symbol + 1, 0)
            cut = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (symbol[1:] == 0) | (symbol[:-1] == 0)])
            size = np.diff(np.r_[cut, len(symbol)])
            good = (size >= self.lengths.min()) & (symbol[cut] > 0)
            cut, size = cut[good], size[good]
            if len(cut):
                place = np.repeat(cut - np.cumsum(np.r_[0, size + 1])[:-1], size + 1) + np.arange(size.sum() + len(cut))
                stop = np.cumsum(size + 1) - 1
                sequence = symbol[np.minimum(place, len(symbol) - 1)]
                sequence[stop] = 0
                index = FMIndex(sequence, len(self.vocabulary))
                low, high = index.ranges(self.patterns, self.lengths)
                count = np.maximum(high - low, 0)
                phrase = np.repeat(np.arange(len(count)), count)
                rows = np.repeat(low - np.cumsum(np.r_[0, count])[:-1], count) + np.arange(count.sum())
                at = place[index.locate(rows)]
                np.add.at(hit, at, 1)
                np.add.at(hit, at + self.lengths[phrase], -1)
                for t, p in set(zip(text[at].tolist(), phrase.tolist())):
                    items[t].update(self.owners[p])
        covered = np.flatnonzero(np.cumsum(hit)[:-1])
        owner = text[covered]
        spans = np.stack([start[covered], end[covered]], 1) - first[owner][:, None]
        # Neighbouring hit words go with what stands between them.
        joined = np.r_[False, (covered[1:] == covered[:-1] + 1) & (owner[1:] == owner[:-1])]
        spans[1:][joined[1:], 0] = spans[:-1][joined[1:], 1]
        bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
        return [(totals[i], int(bounds[i + 1] - bounds[i]),
                 merged(spans[bounds[i]:bounds[i + 1]]).ravel().tolist(), sorted(items[i]))
                for i in range(len(texts))]


def _blocks(rows: Iterable, size: int) -> Iterator[list]:
    block, held = [], 0
    for item, text in rows:
        text = (text or "").encode()
        if block and held + len(text) > size:
            yield block
            block, held = [], 0
        block.append((item, text))
        held += len(text)
    yield block


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                       block_bytes: int = BLOCK_BYTES, keep_text: bool = True) -> DataFrame:
    """Add to every document which of its words lie in phrases of the benchmark.

    A phrase is ``window`` consecutive words of an item, or all words of a
    shorter one. New columns: ``n_words``, ``n_hit`` (words inside any
    occurrence), ``hit_items`` (sorted ids as strings), ``hit_spans`` (flat
    ``[start, end, ...]`` byte offsets to remove) and, where the text is kept,
    ``clean_text`` without them.

    Null and empty texts have no words. Items without words find nothing; items
    without an id are found but not listed. Each row is searched alone, so
    repeated rows and empty tables need no care; columns of ``docs`` named like
    a new one are replaced. The benchmark is read in blocks of bounded size and
    the documents once for each block.
    """
    columns = {"n_words": "long", "n_hit": "long", "hit_spans": "array<long>", "hit_items": "array<string>"}
    docs = docs.drop(*columns, "clean_text")
    if keep_text:
        columns["clean_text"] = "string"
    rows = benchmark.select(F.col(item_col).cast("string"), item_text_col).toLocalIterator()
    found = docs
    for i, block in enumerate(_blocks(rows, block_bytes)):
        phrases = Phrases(block, window)
        if i:
            found = saved(found, "contamination")

        def make(phrases=phrases, again=i > 0):
            def compute(batch: pa.RecordBatch) -> dict[str, object]:
                texts = as_bytes(batch.column(text_col))
                results = phrases.find(texts)
                if again:
                    before = zip(*(batch.column(c).to_pylist() for c in ("hit_spans", "hit_items")))
                    results = [_both(r, *b) for r, b in zip(results, before)]
                    results = [(n, len(_words_in(t, s)), s, items)
                               for t, (n, _, s, items) in zip(texts, results)]
                made = dict(zip(columns, map(list, zip(*results))))
                if keep_text:
                    made["clean_text"] = [without_spans(t, r[2]) for t, r in zip(texts, results)]
                return made
            return compute
        found = add_columns(found, text_col, columns, make)
    return found if keep_text else found.drop(text_col)


def _both(result: tuple, spans: list[int], items: list[str]) -> tuple:
    both = merged(np.array(result[2] + spans, np.int64).reshape(-1, 2)).ravel().tolist()
    return result[0], 0, both, sorted({*result[3], *items})


def _words_in(text: bytes, spans: list[int]) -> np.ndarray:
    start = word_places(text.lower())[0]
    edge = np.searchsorted(np.array(spans, np.int64), start, "right")
    return start[edge % 2 == 1]


def without_spans(text: bytes, spans: list[int]) -> str:
    """The text without the bytes in flat ``[start, end, ...]`` spans."""
    edges = [0, *spans, len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])).decode("utf-8", "ignore")
