"""Tokens of two tokenizers aligned with each other, and how often each pair is linked.

Both tokenizers encode the whole text. Where both begin a token with a space at the
same byte, the ids before it and after it are aligned apart from each other. These
windows are mostly single words. Where one side has a single token there is nothing to
align, and most of the others have been aligned before.
"""

from __future__ import annotations

import json
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from analogcast.llm.byte_bpe import PATTERN
from analogcast.llm.common import add_columns, as_bytes, saved

MARK = "▁"
# Windows that a task remembers, and the tokens that such a window may have.
REMEMBERED, SHORT = 200_000, 32
LONG_SPACE = 100_000
CHUNK = 500_000
# Texts whose links are looked up at a time.
ROWS = 256


def letter_bytes() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable bytes of Latin-1 stand for themselves, the others take the letters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def byte_level_ranks(model: bytes) -> dict[bytes, int]:
    """Tokens and ids of a byte-level BPE in a ``.json`` file, special tokens left out.

    Merging by least id is right only where the file lists its merges in the order of
    the ids they make, as files of this kind do; any other is refused.
    """
    content = json.loads(model)["model"]
    vocabulary, byte = content["vocab"], letter_bytes()
    made = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in content["merges"]]
    if made != sorted(made):
        raise ValueError("the tokenizer's merges are not in the order of its ids")
    merged = set(made)
    return {bytes(byte[c] for c in t): i for t, i in vocabulary.items() if i in merged or len(t) == 1}


def pair_type(first: int, second: int) -> str:
    """The type that can number every pair of ids of two vocabularies of these sizes."""
    return "int" if first * second <= 1 << 31 else "long"


def vocabulary_sizes(first: bytes, second: bytes) -> tuple[int, int]:
    """How many ids the byte-level BPE (first) and the SentencePiece model (second) have."""
    import sentencepiece
    return (max(byte_level_ranks(first).values()) + 1,
            sentencepiece.SentencePieceProcessor(model_proto=second).get_piece_size())


class Vocabulary:
    """The bytes of every token, their number, whether a space comes first, and the id as text.

    An id is followed by ``inner`` within a group of tokens and by ``last`` at its end.
    """

    def __init__(self, tokens: list[bytes], last: str, inner: str = ","):
        self.bytes = tokens
        self.sizes_list = [len(t) for t in tokens]
        self.sizes = np.array(self.sizes_list, np.int64)
        self.spaced = np.array([t[:1] == b" " for t in tokens], bool)
        self.names = np.array([[f"{i}{inner}", f"{i}{last}"] for i in range(len(tokens))], object)


class Aligner:
    """Encodes texts with a byte-level BPE (first) and a SentencePiece model (second)."""

    def __init__(self, first: bytes, second: bytes):
        import sentencepiece
        import tiktoken
        self.ranks = ranks = byte_level_ranks(first)
        self.a = tiktoken.Encoding("first", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=second)
        entries = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            entries[i] = token
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.sides = (Vocabulary(entries, "|"),
                      Vocabulary([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(MARK, " ").encode()
                                  for i, p in enumerate(pieces)], ";"))
        self.pair_type = pair_type(*(len(v.bytes) for v in self.sides))
        self.known: dict[bytes, tuple[int, ...]] = {}

    @cached_property
    def pieces(self):
        """The byte-level BPE for text that is split already; few tasks need it."""
        import tiktoken
        return tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=self.ranks, special_tokens={})

    def window(self, a: list[int], b: list[int]) -> tuple[int, ...]:
        """Which tokens of both sides end together before the window does: both places in one number."""
        sizes, found, k = [v.sizes_list for v in self.sides], [], 0
        end_a, end_b = 0, sizes[1][b[0]]
        for i, token in enumerate(a[:-1]):
            end_a += sizes[0][token]
            while end_b < end_a:
                k += 1
                end_b += sizes[1][b[k]]
            if end_a == end_b:
                found.append(i << 32 | k)
        return tuple(found)

    def encode_first(self, text: str) -> list[int]:
        """Ids of the byte-level BPE. Its library can't split a text with endless white space itself."""
        if len(text) > LONG_SPACE and regex.search(rf"\s{{{LONG_SPACE}}}", text):
            return [i for piece in regex.findall(PATTERN, text) for i in self.pieces.encode_ordinary(piece)]
        return self.a.encode_ordinary(text)

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both tokenizers; none for a text whose bytes either of them changes."""
        ids = [self.encode_first(" " + t) for t in texts], self.b.encode(texts, num_threads=1)
        pieces = self.sides[1].bytes.__getitem__
        for i, text in enumerate(texts):  # the byte-level BPE keeps all bytes by its nature
            if not text or b"".join(map(pieces, ids[1][i])) != b" " + text.encode():
                ids[0][i] = ids[1][i] = []
        return ids

    def shared_ends(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each token of both sides, whether one of the other side ends with it."""
        ends = [np.cumsum(v.sizes[x]) for v, x in zip(self.sides, (a, b))]
        starts = [e - v.sizes[x] for v, x, e in zip(self.sides, (a, b), ends)]
        # Anchors: places where both sides begin a token with a space, so that both end one there.
        spaced = [np.zeros(int(ends[0][-1]) + 1 if len(a) else 1, bool) for _ in ends]
        for v, x, at, found in zip(self.sides, (a, b), starts, spaced):
            found[at[v.spaced[x]]] = True
        anchors = spaced[0] & spaced[1]
        first = [np.flatnonzero(anchors[at]) for at in starts]
        stop = [np.r_[f[1:], len(x)][:len(f)] for f, x in zip(first, (a, b))]
        last = [np.zeros(len(x), bool) for x in (a, b)]
        for found, at in zip(last, stop):
            found[at - 1] = True
        # Only windows with several tokens on both sides can hold further shared ends.
        several = np.flatnonzero((stop[0] - first[0] > 1) & (stop[1] - first[1] > 1))
        # Ids as bytes, those of the second side above all of the first: joined, they are
        # the window's tuple of ids, quick to compare.
        packed = [(x + up).astype("<u4").tobytes() for x, up in ((a, 0), (b, len(self.sides[0].bytes)))]
        places = [x[several] for x in (first[0], stop[0], first[1], stop[1])]
        known, results = self.known, []
        for i, j, k, l in zip(*((4 * x).tolist() for x in places)):
            key = packed[0][i:j] + packed[1][k:l]
            found = known.get(key)
            if found is None:
                found = self.window(a[i // 4:j // 4].tolist(), b[k // 4:l // 4].tolist())
                if len(key) <= 4 * SHORT:
                    known[key] = found
            results.append(found)
        if len(known) > REMEMBERED:
            known.clear()
        inner = np.fromiter(chain.from_iterable(results), np.int64)
        of = np.repeat(np.arange(len(results)), list(map(len, results)))
        last[0][places[0][of] + (inner >> 32)] = True
        last[1][places[2][of] + (inner & 0xFFFFFFFF)] = True
        return last[0], last[1]

    def align(self, texts: list[str]) -> dict[str, object]:
        """The columns ``n_a``, ``n_b``, ``n_groups``, ``groups`` and ``_links`` of some texts."""
        ids = self.encode(texts)
        counts = [np.fromiter(map(len, side), np.int64) for side in ids]
        flat = [np.fromiter(chain.from_iterable(side), np.int64, int(n.sum())) for side, n in zip(ids, counts)]
        last = self.shared_ends(*flat)
        # Write each group's ids of the first side, then those of the second.
        stops = [np.flatnonzero(x) + 1 for x in last]
        groups = [np.cumsum(x) - x for x in last]
        names = np.empty(len(flat[0]) + len(flat[1]), object)
        for v, x, end, before in zip(self.sides, flat, last, (np.r_[0, stops[1]][groups[0]], stops[0][groups[1]])):
            names[np.arange(len(x)) + before] = v.names[x, end.astype(np.int8)]
        bounds = np.r_[0, np.cumsum(counts[0] + counts[1])].tolist()
        links = flat[0][last[0]] * len(self.sides[1].bytes) + flat[1][last[1]]
        offsets = np.searchsorted(stops[0], np.r_[0, np.cumsum(counts[0])], "right")
        kind = {"int": pa.int32(), "long": pa.int64()}[self.pair_type]
        return {"n_a": counts[0], "n_b": counts[1], "n_groups": np.diff(offsets),
                "groups": ["".join(names[i:j].tolist())[:-1] for i, j in zip(bounds, bounds[1:])],
                "_links": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(links, kind))}


def link_counts(aligned: DataFrame, second: int) -> DataFrame:
    """``(pair, count, best)`` for all links; ``best`` marks the second token's most frequent partners.

    A pair is the first id times ``second``, the size of the second vocabulary, plus the second id.
    """
    pairs = aligned.select(F.explode("_links").alias("pair")).groupBy("pair").agg(F.count("*").alias("count"))
    of_second = Window.partitionBy(F.col("pair") % second)
    return pairs.withColumn("best", F.col("count") == F.max("count").over(of_second))


def align_tokenizers(docs: DataFrame, first_file: str, second_file: str, text_col: str = "text",
                     keep_text: bool = True) -> DataFrame:
    """Align the tokens of a byte-level BPE (``.json``) and a SentencePiece model (``.model``).

    New columns: ``n_a`` and ``n_b`` (tokens of each), ``groups`` (ids between shared
    ends, as ``a1,a2|b1;a3|b2,b3``) with their number ``n_groups``, and ``n_links``, the pairs
    of tokens that end together. Over the whole corpus each pair of ids has a count of its
    links: ``count_sum`` adds those of the document's links, and ``n_best`` is how many of
    them have the highest count of their second token.

    Null and empty texts, and texts that a tokenizer changes, have no tokens. Texts may
    be of any length. Repeated rows are aligned and counted each; an empty table gives
    an empty result, and columns of ``docs`` named like a new one are replaced.

    Two tokens that end together end in the same bytes, so one of them ends the other.
    Their pairs are thus no more than the bytes of both vocabularies, about half a
    million, however large the corpus is; that table goes to every task.
    """
    with open(first_file, "rb") as f, open(second_file, "rb") as g:
        models = f.read(), g.read()
    sizes = vocabulary_sizes(*models)

    def aligner():
        own = Aligner(*models)
        return lambda batch: own.align([t.decode("utf-8", "replace") for t in as_bytes(batch.column(text_col))])

    columns = {"n_a": "long", "n_b": "long", "n_groups": "long", "groups": "string",
               "_links": f"array<{pair_type(*sizes)}>"}
    docs = docs.drop("n_links", "n_best", "count_sum")
    aligned = saved(add_columns(docs, text_col, columns, aligner, keep_text, CHUNK), "aligned")
    table = link_counts(aligned, sizes[1]).orderBy("pair").toArrow()
    pairs, counts, best = (table.column(c).to_numpy() for c in ("pair", "count", "best"))

    def some(links: pa.Array) -> pa.Array:
        n_links = np.diff(links.offsets.to_numpy())
        at = np.searchsorted(pairs, links.flatten().to_numpy())
        row = np.repeat(np.arange(len(n_links)), n_links)
        sums = np.diff(np.r_[0, np.cumsum(counts[at])][np.r_[0, np.cumsum(n_links)]])
        n_best = np.bincount(row[best[at]], minlength=len(n_links))
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (n_links, n_best, sums)], list(scores))

    def score(links: pa.Array) -> pa.Array:
        """Counts of a few texts at a time: those of a whole batch would take several times its memory."""
        return pa.concat_arrays([some(links.slice(i, ROWS)) for i in range(0, max(len(links), 1), ROWS)])

    scores = {"n_links": "long", "n_best": "long", "count_sum": "long"}
    # Only the links go to Python: the groups are several times as long as the text.
    scored = F.arrow_udf(score, ", ".join(f"{c} {kind}" for c, kind in scores.items()))("_links")
    return aligned.withColumn("_scores", scored).select(*aligned.drop("_links").columns, "_scores.*")
