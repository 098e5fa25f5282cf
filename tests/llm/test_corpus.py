"""Corpus operators against brute force, public libraries and round trips, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

# Made-up texts: empty, null, copies, a near copy, odd characters and a long one.
_WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho".split()
_r = random.Random(5)
_LONG = " ".join(_r.choice(_WORDS) + str(_r.randrange(90)) for _ in range(900)) + "."
TEXTS = [None, "", "", " \n\t ", "One short line.", _LONG, _LONG, _LONG.replace("alpha", "Alpha", 1),
         "x" * 700, "ab " * 300, "Ünïcode – 日本語 🙂 don't  stop now 12345", "The <|endoftext|> mark",
         _LONG[500:900] + " Ends apart.", "Licensed under the Apache License, Version 2.0."]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(5, _LONG, "clash"), (None, "No id here.", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("doc_id < 0")


def _data(text):
    return (text or "").encode()


def test_every_operator_takes_an_empty_table(none):
    from analogcast.llm import (byte_bpe, decontaminate, language_model, licenses, quality, repeats, sharding,
                                simhash, token_counts)
    folder = os.environ["TOKENIZER_DIR"]
    bench = none.select(F.col("doc_id").alias("item_id"), "text")
    made = [byte_bpe.encode_texts(none, f"{folder}/byte_bpe_multi_50k.tiktoken"),
            decontaminate.find_contamination(none, bench), language_model.score_documents(none),
            licenses.scan_licenses(none), quality.quality_rules(none), repeats.remove_repeats(none),
            sharding.shard_documents(none), simhash.near_duplicates(none),
            token_counts.count_tokens(none, f"{folder}/piece_bpe_32k.model")]
    assert [m.count() for m in made] == [0] * len(made)


def test_token_counts_equal_the_library_and_are_stored_once(spark, docs, tmp_path):
    import sentencepiece

    from analogcast.llm.token_counts import count_tokens
    path = os.environ["TOKENIZER_DIR"] + "/piece_bpe_32k.model"
    coder = sentencepiece.SentencePieceProcessor(model_file=path)
    cache = str(tmp_path / "cache")
    for _ in range(2):
        rows = count_tokens(docs, path, cache).collect()
        assert sorted((r.n_bytes, r.n_tokens) for r in rows) == sorted(
            (len(_data(r.text)), len(coder.encode(r.text or ""))) for r in docs.collect())
        assert spark.read.parquet(cache).count() == docs.select(F.coalesce("text", F.lit(""))).distinct().count()


def test_license_rules_read_sentences_in_order():
    from analogcast.llm.licenses import SENTENCES, match_rules
    assert match_rules(["mit-grant", "mit-condition", "mit-warranty"]) == ["MIT"]
    assert match_rules(["mit-condition", "mit-grant"]) == []
    assert match_rules(["bsd-grant", "bsd-source", "bsd-binary", "gpl3-notice"]) == ["BSD-2-Clause", "GPL-3.0-only"]
    assert {s for s in SENTENCES} >= {"mpl2-notice"}


def test_licenses_are_found_in_documents(spark):
    from analogcast.llm.licenses import SENTENCES, scan_licenses
    mit = " ".join(SENTENCES[s][0] for s in ("mit-grant", "mit-condition", "mit-warranty"))
    texts = ["Words.\nReleased under the MIT License.", mit.replace(" of ", "\nof "), "A licence to print money.", None]
    rows = scan_licenses(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    assert [r.licenses for r in rows.orderBy("doc_id").collect()] == [["MIT"], ["MIT"], [], []]


# Made-up notices, and grants as public licences word them.
_GNU = "you can redistribute it and/or modify\nit under the terms of the GNU {} as published by\nthe Free Software Foundation"


@pytest.mark.parametrize("text, licences", [
    ("Some words.\nAll rights reserved.", ["LicenseRef-All-Rights-Reserved"]),
    ("© 2020 Example Ltd. All rights reserved.", ["LicenseRef-All-Rights-Reserved"]),
    ("Licensed under CC BY 4.0. All content is free.", ["CC-BY-4.0"]),
    ("Licensed under the Apache License, Version 2.0. See LICENSE", ["Apache-2.0"]),
    ("This library is free software; " + _GNU.format("Lesser General Public License") + "; either\nversion 2.1 of the "
     "License, or (at your option) any later version.", ["LGPL-2.1-or-later"]),
    ("This is free software: " + _GNU.format("Affero General Public License") + ", either version 3 of the\nLicense, or "
     "(at your option) any later version.", ["AGPL-3.0-or-later"]),
    ("This is free software; " + _GNU.format("General Public License") + "; version 2 of the License.", ["GPL-2.0-only"]),
    ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Copyright", ["GPL-3.0-only"]),
    ("Apache License\n  Version 2.0, January 2004\n http://www.apache.org/licenses/\n\nTERMS", ["Apache-2.0"]),
    ("Our text is licensed under a\nCreative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
    ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
    ("# SPDX-License-Identifier: Apache-2.0 OR MIT", ["Apache-2.0", "MIT"]),
    ("// SPDX-License-Identifier: GPL-2.0+", ["GPL-2.0-or-later"]), ("Released under CC0 1.0.", ["CC0-1.0"]),
    ("She worked under the licence of a friend.", [])])
def test_common_licences_are_recognised(text, licences):
    from analogcast.llm.licenses import _known, find_sentences, match_rules
    assert match_rules(find_sentences(text.encode(), _known())) == licences


def test_one_line_notices_and_wrapped_texts_are_both_found():
    from analogcast.llm.licenses import SENTENCES, _known, find_sentences, match_rules
    grant = " ".join(SENTENCES[s][0] for s in ("bsd-grant", "bsd-source", "bsd-binary")).replace(" and ", "\nand ")
    text = f"A heading\nReleased under the MIT License\nand more words\n\nCopyright 2020 A. All rights reserved.\n{grant}"
    assert match_rules(find_sentences(text.encode(), _known())) == ["MIT", "BSD-2-Clause"]
    more = b"Licensed under CC BY 4.0. All content is free.\nLicensed under the Apache License, Version 2.0. See LICENSE"
    assert match_rules(find_sentences(more, _known())) == ["CC-BY-4.0", "Apache-2.0"]


def _hits(items, text, window):
    find = lambda t: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = find(text), set(), set()
    for item, phrase in items:
        p = find(phrase)
        for i in range(max(1, len(p) - window + 1) if p else 0):
            part = p[i:i + window]
            for at in range(len(words) - len(part) + 1):
                if words[at:at + len(part)] == part:
                    hit |= set(range(at, at + len(part)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [1_000_000, 30])
def test_contamination_equals_brute_force(spark, block_bytes):
    from analogcast.llm.decontaminate import find_contamination
    r = random.Random(2)
    make = lambda n: " ".join(r.choice(["a", "B", "é", "1", "-", "cc"]) for _ in range(n))
    items = [(i, make(r.randint(0, 9))) for i in range(12)] + [(90, None)]
    texts = [make(r.randint(0, 40)) for _ in range(25)] + [None]
    found = find_contamination(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                               spark.createDataFrame(items, "item_id long, text string"), window=4,
                               block_bytes=block_bytes).orderBy("doc_id").collect()
    assert [(f.n_words, f.n_hit, f.hit_items) for f in found] == [_hits(items, t, 4) for t in texts]
    assert all(f.clean_text == (f.text or "") for f in found if not f.n_hit)


def test_match_lengths_equal_brute_force():
    from analogcast.llm.repeats import match_lengths
    for seed in range(60):
        r = random.Random(seed)
        strings = [bytes(r.choice(b"ab") for _ in range(r.randint(1, 9))) for _ in range(r.randint(1, 5))]
        places = [(s, i) for s in range(len(strings)) for i in range(len(strings[s]))]
        matched, starts = match_lengths(strings)
        for s, i in places:
            best = max((len(os.path.commonprefix([strings[s][i:], strings[t][j:]]))
                        for t, j in places if (t, j) != (s, i)), default=0)
            assert matched[starts[s] + i] == best


@pytest.mark.parametrize("index_bytes", [900_000, 100])
def test_repeats_equal_brute_force(docs, index_bytes):
    from analogcast.llm.repeats import remove_repeats
    rows = remove_repeats(docs, length=200, index_bytes=index_bytes).collect()
    data = [_data(r.text) for r in rows]
    seen: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - 199):
            seen[d[i:i + 200]] = seen.get(d[i:i + 200], 0) + 1
    for d, r in zip(data, rows):
        gone = {j for i in range(len(d) - 199) if seen[d[i:i + 200]] > 1 for j in range(i, i + 200)}
        assert bytes(r.kept_bytes) == bytes(b for j, b in enumerate(d) if j not in gone)
        assert sum(r.removed_spans[1::2]) - sum(r.removed_spans[::2]) == len(gone)


def test_shards_are_even_gapless_and_keep_copies_together(spark):
    from analogcast.llm.sharding import shard_documents
    rows = [(i, f"text {i % 700} " * (i % 700 % 9 + 1)) for i in range(3000)] + [(None, None), (7, "text 7 ")]
    placed = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), shards=4).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(placed) == len(rows) and len(sizes) == 4 and sizes.max() <= 1.03 * sizes.min()
    assert all(sorted(g) == list(range(len(g))) for _, g in placed.groupby("shard")["slot"])
    assert (placed.groupby("text_crc32")["shard"].nunique() > 1).sum() <= 3


def test_shards_hold_the_whole_documents(spark, docs, tmp_path):
    from analogcast.llm.sharding import shard_documents
    path = str(tmp_path / "shards")
    placed = shard_documents(docs, shards=3, path=path).collect()
    rows = [r for i in range(3) for r in spark.read.parquet(f"{path}/shard={i}").withColumn("shard", F.lit(i)).collect()]
    held = lambda found: sorted(((r.doc_id, r.text, r.n_tokens) for r in found), key=repr)
    assert held(rows) == held(placed) == held(docs.collect())
    assert {(r.shard, r.slot) for r in rows} == {(r.shard, r.slot) for r in placed} and len({r.shard for r in rows}) > 1
    assert all((r.size, r.text_crc32) == (len(_data(r.text)) + 1, zlib.crc32(_data(r.text))) for r in placed)


def test_one_group_of_copies_is_divided(spark):
    from analogcast.llm.sharding import shard_documents
    placed = shard_documents(spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("same").alias("text")), 4)
    assert all(abs(r["count"] - 1000) < 30 for r in placed.groupBy("shard").count().collect())


def test_archives_return_what_was_written(spark, tmp_path):
    from analogcast.llm.warc import read_archives, write_archives
    body = "<p>é</p>" * 200
    pages = [(1, "http://a.example/\r\nX: y", body), (2, None, body), (3, "u", None), (4, "u", "short"), (5, "u", "short")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r.page_id: r for r in read_archives(write_archives(table, str(tmp_path / "a"))).collect()}
    assert {k: r.record_type for k, r in rows.items()} == {
        "1": "revisit", "2": "response", "3": "response", "4": "response", "5": "response"}
    assert rows["1"].refers_to == "2" and rows["1"].payload is None
    for page, _, html in pages:
        r = rows[str(page)]
        assert (r.payload_bytes, r.payload_digest) == (len(_data(html)), hashlib.sha1(_data(html)).hexdigest())
        assert page == 1 or bytes(r.payload) == _data(html)


def test_damaged_records_are_refused():
    from analogcast.llm.warc import parse_record, record
    good = record("response", "1", "u", b"abc", hashlib.sha1(b"abc").hexdigest(), None, "2020-01-01T00:00:00Z")
    assert parse_record(good)["payload"] == b"abc"
    for bad in (good[:-1], good.replace(b"abc", b"abd"), good[5:]):
        with pytest.raises(ValueError):
            parse_record(bad)


def test_quality_rules_clean_lines_and_keep_clean_documents(spark):
    from analogcast.llm.quality import clean_lines, line_fault, text_counts
    good = "The river runs past the old mill and on to the sea, as it always has."
    assert line_fault(good) is None
    assert line_fault("Home | News | Sport | About") == "navigation"
    assert line_fault("BUY!! NOW!! CHEAP!! DEALS!!") == "punctuation"
    assert line_fault("Win&&& big### now$$$ (today) here***;") == "punctuation"
    assert line_fault("We use cookies on this site.") == "boilerplate"
    assert clean_lines(f"{good}\nHome | News | About") == (good, True)
    assert clean_lines("Home | News | Sport | About\nOk then.")[1] is False
    assert text_counts("a b c d e\na b c d e\n\n") == (10, 10, 0, 1, 10)
    assert text_counts("") == (0, 0, 0, 0, 0)


@pytest.mark.parametrize("line", [
    "The new design in blue sold well.", "See the catalog in the hall.", "They gained market share on Monday.",
    "Spread more butter.", "He had to sign in at the gate before noon.", "}", "});", "a == b", "x && y", "## Results",
    "**Note**", "-----", "| a | b | c |", "|---|---|", "cat a.txt | sort -u | wc -l"])
def test_clean_lines_break_no_rule(line):
    from analogcast.llm.quality import line_fault
    assert line_fault(line) is None


@pytest.mark.parametrize("line", [
    "Sign in", "Read more", "© 2020 Example Ltd. All rights reserved.", "Tous droits réservés.", "Lire la suite",
    "Wir verwenden Cookies, um Ihr Erlebnis zu verbessern.", "Alle Cookies akzeptieren", "Política de privacidad", "Leer más"])
def test_page_furniture_is_boilerplate_in_four_languages(line):
    from analogcast.llm.quality import line_fault
    assert line_fault(line) == "boilerplate"


def test_code_tables_and_refrains_stay_whole():
    from analogcast.llm.quality import clean_lines
    code = "for (;;) {\n  if (a) {\n    go();\n  }\n  if (b) {\n    go();\n  }\n}"
    table = "name | size | kind\n--- | --- | ---\na | 1 | x\nb | 2 | y"
    fenced = "```\n%% $$ %%\nHome | News | About\n```"
    verse = "\n".join(f"Verse {i} tells of the sea.\nRow on, row on." for i in range(6))
    for text in (code, table, fenced, verse):
        assert clean_lines(text) == (text, True)
    assert clean_lines("Buy it now.\n" * 40)[0].count("Buy") == 1


def _brute_fingerprint(text):
    import xxhash
    words = _data(text).lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_classes(docs):
    from analogcast.llm.simhash import near_duplicates
    rows = near_duplicates(docs).collect()
    assert all(int(r.fingerprint, 16) == _brute_fingerprint(r.text) for r in rows)
    assert {r.component_id for r in rows if r.doc_id in (0, 1, 2, 3)} == {0}
    assert {r.component_id for r in rows if r.doc_id in (5, 6)} == {5}


@pytest.mark.parametrize("crowd", [16, 0])
@pytest.mark.parametrize("max_bits", [1, 2])
def test_links_reach_the_same_classes_as_all_pairs(spark, crowd, max_bits):
    from analogcast.llm.components import components
    from analogcast.llm.simhash import near_links
    r = random.Random(3)
    base = [r.getrandbits(64) for _ in range(4)]
    prints = sorted({b ^ sum(1 << r.randrange(64) for _ in range(r.randint(0, 3))) & (2**64 - 1)
                     for b in base for _ in range(25)})
    signed = [int(np.uint64(p % 2**64).astype(np.int64)) for p in prints]
    root = {p: p for p in signed}
    before = None
    while before != root:  # spread the least label along all links
        before = dict(root)
        for a in signed:
            for b in signed:
                if bin((a ^ b) & (2**64 - 1)).count("1") <= max_bits:
                    root[a] = root[b] = min(root[a], root[b])
    links = near_links(spark.createDataFrame([(p,) for p in signed], "f long"), max_bits, crowd)
    found = {x.node: x.root for x in components(links).collect()}
    assert {p: found.get(p, p) for p in signed} == root


def test_byte_bpe_equals_tiktoken_and_decodes():
    import tiktoken

    from analogcast.llm.byte_bpe import PATTERN, Coder, parse_ranks
    with open(os.environ["TOKENIZER_DIR"] + "/byte_bpe_multi_50k.tiktoken", "rb") as f:
        ranks = parse_ranks(f.read())
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    r = random.Random(9)
    texts = [t or "" for t in TEXTS] + ["x" * 30_000, "".join(r.choice("thenaxé") for _ in range(20_000))]
    texts += ["".join(r.choice("thenaxé") for _ in range(r.randint(400, 600))) for _ in range(60)]
    ids = (coder := Coder(ranks)).encode(texts)
    assert ids == [library.encode_ordinary(t) for t in texts]
    assert coder.decode(ids) == [t.encode() for t in texts]


def test_language_model_beats_word_frequencies_on_held_out_texts(spark):
    from analogcast.llm.language_model import score_documents
    r = random.Random(4)
    # Made-up language: words follow each other in a fixed order, with a few rare ones.
    texts = [" ".join(_WORDS[(s + i) % 17] if r.random() < 0.95 else f"rare{r.randrange(999)}" for i in range(120))
             for s in (r.randrange(17) for _ in range(500))] + [None]
    rows = score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), head=60).collect()
    held = [x for x in rows if x.held_out and x.n_tokens > 1]
    assert held and sum(x.score for x in held) > 0.8 * sum(x.base_score for x in held)
    assert {x.n_tokens for x in rows} == {121, 1} and all(x.n_known == x.n_tokens for x in rows if not x.held_out)


def test_pipeline_stages_keep_the_columns_of_documents(spark, tmp_path):
    import corpus_pipeline
    good = "The river runs past the old mill.\nBoats lie there in winter, and children skate around them."
    other = " ".join(f"{w}{i} stands here" for i, w in enumerate(_WORDS * 3)) + "."
    leak = " ".join(f"answer{i}" for i in range(12))
    rows = [(1, good, 5), (2, good, 5), (3, f"{other}\n{leak}.", 5), (4, "BUY!! NOW!! " * 20, 5), (5, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "n_chars"]
    left = {r.doc_id: r for r in docs.collect()}
    assert set(left) == {1, 3} and left[1].text == good and "answer" not in left[3].text
    assert left[3].n_chars == len(left[3].text)
    assert all(r.decodes for r in corpus_pipeline.run(spark, str(tmp_path)).collect())
