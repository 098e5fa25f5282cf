"""Rearranged documents against regular expressions and round trips, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

# Made-up texts: empty, white space only, odd letters, marks inside, and a very long one.
TEXTS = [None, "", " \n\t", "word", " a  b\n", "日本 🙂  é\x0b x", "has <M> inside", "a b c", "tail  ",
         "long words " * 60_000]


def _units(text):
    return [m.end() for m in re.finditer(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)]


def test_boundary_sets_find_every_member():
    from analogcast.llm.boundaries import Array, Bitmap, BoundarySet, Runs
    r = np.random.default_rng(1)
    sparse, dense = np.sort(r.choice(65536, 50, False)), np.sort(r.choice(65536, 30_000, False)) + (2 << 16)
    offsets = np.r_[sparse, dense, np.arange(5 << 16, (5 << 16) + 60_000)]
    found = BoundarySet(offsets)
    assert [type(c) for c in found.containers] == [Array, Bitmap, Runs]
    assert [found.select(i) for i in range(len(offsets))] == offsets.tolist()
    with pytest.raises(IndexError):
        found.select(len(offsets))


def test_documents_are_cut_between_units_and_restored(spark):
    from analogcast.llm.fill_in_middle import fill_in_middle, restored_text
    rows = [(i, TEXTS[i % len(TEXTS)], "clash") for i in range(150)] + [(3, "word", "clash"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Form string")
    made = fill_in_middle(docs).withColumn("back", restored_text("arranged", "form")).collect()
    assert len(made) == len(rows) and {m.form for m in made} == {"plain", "psm", "spm"}
    for m in made:
        text, ends = m.text or "", [0, *_units(m.text or "")]
        h = hashlib.sha256(f"42:{'' if m.doc_id is None else m.doc_id}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(h[i:i + 8], 16) for i in range(0, 32, 8))
        assert m.back == text and m.n_units == len(ends) - 1
        plain = not text or "<M>" in text or h3 % 100 >= 50
        assert m.form == ("plain" if plain else "spm" if h4 % 100 < 80 else "psm")
        if plain:
            assert (m.prefix_chars, m.middle_chars, m.arranged) == (None, None, text)
            continue
        start, stop = sorted(ends[x % len(ends)] for x in (h1, h2))
        assert (m.prefix_chars, m.middle_chars) == (start, stop - start)
        assert m.arranged.endswith("<M>" + text[start:stop])
    assert fill_in_middle(docs.where("doc_id < 0")).count() == 0


@pytest.mark.parametrize("marks", [("", "<S>", "<M>"), ("<P>", "<P>", "<M>"), ("ab", "bc", "x"), ("a", "xay", "b")])
def test_marks_that_could_be_confused_are_refused(spark, marks):
    from analogcast.llm.fill_in_middle import fill_in_middle
    with pytest.raises(ValueError):
        fill_in_middle(spark.range(1).select(F.col("id").alias("doc_id"), F.lit("a").alias("text")), marks=marks)


def test_any_text_comes_back_with_other_marks():
    from analogcast.llm.fill_in_middle import arrange
    r = random.Random(6)
    for i in range(300):
        text = "".join(r.choice("<|pre> \nab") for _ in range(r.randrange(40)))
        n, form, start, size, out = arrange(text, i, 1, 100, 50, ("<|pre|>", "<|suf|>", "<|mid|>"))
        assert n == len(_units(text)) and sorted(out) == sorted(text + ("<|pre|><|suf|><|mid|>" if form != "plain" else ""))
