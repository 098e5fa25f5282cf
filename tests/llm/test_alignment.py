"""Aligned tokens against all pairs of tokens, on small made-up texts."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

# Made-up texts: empty, copies, no spaces, other scripts, a mark that one tokenizer changes, a very long word.
TEXTS = [None, "", "Tokens of two vocabularies rarely agree.", "Tokens of two vocabularies rarely agree.", "  two  spaces\n\n",
         "日本語のテキスト 🙂", "x▁y", "<s> and <|endoftext|>", "naïve façade", "ab" * 5000, " ", "\t\x00tab",
         "uncharacteristically " * 300, "a" + " " * 150_000 + "b"]


def _ends(tokens):
    at, out = 0, []
    for t in tokens:
        out.append(at := at + len(t))
    return out


def test_groups_and_counts_equal_brute_force(spark):
    import sentencepiece
    from tokenizers import Tokenizer

    from analogcast.llm.alignment import align_tokenizers, letter_bytes
    folder = os.environ["TOKENIZER_DIR"]
    files = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    a, b, byte = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1]), letter_bytes()
    a.encode_special_tokens = True
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "no id", None)],
                                 "doc_id long, text string, Groups string")
    rows = align_tokenizers(docs, *files).collect()
    links, wanted = [], []
    for r in rows:
        first, second = a.encode(" " + (r.text or ""), add_special_tokens=False), b.encode(r.text or "")
        ta = [bytes(byte[c] for c in t) for t in first.tokens]
        tb = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
              for i, p in zip(second, map(b.id_to_piece, second))]
        whole = b" " + (r.text or "").encode()
        same = bool(r.text) and b"".join(ta) == whole == b"".join(tb)
        ids, ends = ((first.ids, second), (_ends(ta), _ends(tb))) if same else (([], []), ([], []))
        at = dict(zip(ends[1], ids[1]))
        links.append([(x, at[end]) for x, end in zip(ids[0], ends[0]) if end in at])
        groups, i, k = [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            j, l = ends[0].index(end, i) + 1, ends[1].index(end, k) + 1
            groups.append("|".join(",".join(map(str, x)) for x in (ids[0][i:j], ids[1][k:l])))
            i, k = j, l
        wanted.append((len(ids[0]), len(ids[1]), len(groups), ";".join(groups)))
    assert [(r.n_a, r.n_b, r.n_groups, r.groups) for r in rows] == wanted
    assert sum(not r.n_a for r in rows) == 3
    count = Counter(x for found in links for x in found)
    best = {y: max(n for (_, z), n in count.items() if z == y) for _, y in count}
    assert [(r.n_links, r.n_best, r.count_sum) for r in rows] == [
        (len(x), sum(count[p] == best[p[1]] for p in x), sum(count[p] for p in x)) for x in links]
    assert align_tokenizers(docs.where(F.lit(False)), *files).count() == 0


def test_groups_do_not_pass_through_python_again(spark):
    from analogcast.llm.alignment import align_tokenizers
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([(1, "two words")], "doc_id long, text string")
    aligned = align_tokenizers(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    plan = aligned._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" not in plan and "score(_links" in plan


def test_pairs_take_the_smallest_type_that_holds_them():
    from analogcast.llm.alignment import Aligner, pair_type
    assert [pair_type(1 << 16, 1 << 15), pair_type((1 << 16) + 1, 1 << 15)] == ["int", "long"]
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", "rb") as f, open(f"{folder}/piece_bpe_32k.model", "rb") as g:
        aligner = Aligner(f.read(), g.read())
    assert aligner.align(["two words"])["_links"].type.value_type == "int32"
