"""Rearranged documents that teach a model to fill in a missing middle."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from analogcast.llm.boundaries import BoundarySet
from analogcast.llm.common import add_columns, as_bytes

# What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")


def unit_ends(text: str) -> np.ndarray:
    """Offset 0 and the end of every unit of a text, in characters.

    A unit is a word with the white space before it; white space after the last
    word is a unit of its own.
    """
    letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    space = (letters == 32) | (letters >= 9) & (letters <= 13)
    ends = np.flatnonzero(~space & np.r_[space[1:], True][:len(space)]) + 1
    return np.r_[0, ends, [len(space)] * int(len(space) and space[-1])].astype(np.int64)


def _numbers(seed: int, doc_id: object) -> list[int]:
    """Four numbers that follow from the seed and the id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def arrange(text: str, doc_id: object, seed: int, share: int, suffix_first: int,
            marks: tuple[str, str, str]) -> tuple[int, str, int | None, int | None, str]:
    """Units, form, characters of prefix and middle, and the rearranged text of one document."""
    ends = BoundarySet(unit_ends(text))
    one, two, chosen, order = _numbers(seed, doc_id)
    n = ends.size - 1
    if not text or any(m in text for m in marks) or chosen % 100 >= share:
        return n, "plain", None, None, text
    start, stop = (ends.select(x) for x in sorted((one % (n + 1), two % (n + 1))))
    prefix, middle, suffix = text[:start], text[start:stop], text[stop:]
    p, s, m = marks
    if order % 100 < suffix_first:
        return n, "spm", start, stop - start, f"{s}{suffix}{p}{prefix}{m}{middle}"
    return n, "psm", start, stop - start, f"{p}{prefix}{s}{suffix}{m}{middle}"


def restored_text(arranged: Column | str, form: Column | str, marks: tuple[str, str, str] = MARKS) -> Column:
    """The original text of a rearranged one, as a column."""
    p, s, m = marks
    whole, form = (F.col(c) if isinstance(c, str) else c for c in (arranged, form))
    head, middle = F.substring_index(whole, m, 1), F.substring_index(whole, m, -1)

    def joined(first: str, second: str, prefix_first: bool) -> Column:
        opening = F.substring_index(head, second, 1)
        opening = F.substring(opening, len(first) + 1, F.length(opening))
        closing = F.substring_index(head, second, -1)
        return F.concat(opening, middle, closing) if prefix_first else F.concat(closing, middle, opening)

    return F.when(form == "psm", joined(p, s, True)).when(form == "spm", joined(s, p, False)).otherwise(whole)


def _check(marks: tuple[str, str, str]) -> None:
    """Refuse marks that could be found anywhere but where they were put."""
    for i, a in enumerate(marks):
        for k, b in enumerate(marks):
            if not a or (i != k and a in b) or any(a.endswith(b[:n]) for n in range(1, min(len(a), len(b)))):
                raise ValueError("marks must not be empty, overlap or hold each other")


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42,
                   share: int = 50, suffix_first: int = 80, marks: tuple[str, str, str] = MARKS,
                   keep_text: bool = True) -> DataFrame:
    """Rearrange ``share`` percent of the documents around a middle that comes last.

    New columns: ``n_units`` (words, see :func:`unit_ends`), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``arranged``. Both cuts fall between units and follow from
    the seed and the id, so a document is treated alike in every run. Of the
    rearranged ones ``suffix_first`` percent have form ``spm``, suffix, prefix, middle;
    the others have ``psm``. :func:`restored_text` undoes either.

    Null and empty texts, and texts in which a mark occurs, keep form ``plain`` with no
    lengths; null becomes empty. Texts may be of any length. Repeated rows are treated
    alike, rows without an id by the seed alone. An empty table gives an empty result,
    and columns of ``docs`` named like a new one are replaced.
    """
    _check(marks)

    def make():
        def compute(batch: pa.RecordBatch) -> dict[str, object]:
            rows = [arrange(t.decode("utf-8", "replace"), i, seed, share, suffix_first, marks)
                    for i, t in zip(batch.column(id_col).to_pylist(), as_bytes(batch.column(text_col)))]
            return dict(zip(columns, zip(*rows)))
        return compute

    columns = {"n_units": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long",
               "arranged": "string"}
    return add_columns(docs, text_col, columns, make, keep_text)
