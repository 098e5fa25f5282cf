"""Licence recognition: known sentences become identifiers, ordered rules read them."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame

from analogcast.llm.common import add_columns, as_bytes

# Sentences of public licence texts and notices, by identifier. Digits stand for
# themselves; case, punctuation and line breaks do not count.
SENTENCES = {
    "mit-notice": ["Released under the MIT License.", "Licensed under the MIT License.",
                   "This project is licensed under the MIT License."],
    "mit-grant": ['Permission is hereby granted, free of charge, to any person obtaining a copy of this software '
                  'and associated documentation files (the "Software"), to deal in the Software without restriction, '
                  'including without limitation the rights to use, copy, modify, merge, publish, distribute, '
                  'sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is '
                  'furnished to do so, subject to the following conditions:'],
    "mit-condition": ["The above copyright notice and this permission notice shall be included in all copies or "
                      "substantial portions of the Software."],
    "mit-warranty": ['THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING '
                     'BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND '
                     'NONINFRINGEMENT.'],
    "apache2-notice": ["Licensed under the Apache License, Version 2.0.",
                       'Licensed under the Apache License, Version 2.0 (the "License");'],
    "apache2-comply": ["you may not use this file except in compliance with the License."],
    "apache2-copy": ["You may obtain a copy of the License at"],
    "gpl3-notice": ["This work is licensed under the GNU General Public License, version 3.",
                    "Licensed under the GNU General Public License, version 3."],
    "gpl-hope": ["This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
                 "even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."],
    "cc-by-nc4-notice": ["Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0.",
                         "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                         "International License."],
    "cc-by4-notice": ["Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0.",
                      "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions "
                   "and the following disclaimer."],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of "
                   "conditions and the following disclaimer in the documentation and/or other materials provided "
                   "with the distribution."],
    "bsd-endorse": ["Neither the name of the copyright holder nor the names of its contributors may be used to "
                    "endorse or promote products derived from this software without specific prior written "
                    "permission."],
    "mpl2-notice": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "mpl2-title": ["Mozilla Public License Version 2.0", "Mozilla Public License, version 2.0"],
    "apache2-title": ["Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
                      "Apache License Version 2.0, January 2004"],
    "apache2-grant": ["Subject to the terms and conditions of this License, each Contributor hereby grants to You a "
                      "perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to "
                      "reproduce, prepare Derivative Works of, publicly display, publicly perform, sublicense, and "
                      "distribute the Work and such Derivative Works in Source or Object form."],
    "gpl1-title": ["GNU GENERAL PUBLIC LICENSE Version 1, February 1989"],
    "mpl1.1-title": ["MOZILLA PUBLIC LICENSE Version 1.1"],
    "gpl2-title": ["GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "gpl3-title": ["GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "lgpl2-title": ["GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "lgpl2.1-title": ["GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"],
    "lgpl3-title": ["GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "agpl3-title": ["GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"],
    "isc-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                  "is hereby granted, provided that the above copyright notice and this permission notice appear in "
                  "all copies.",
                  "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
                  "hereby granted, provided that the above copyright notice and this permission notice appear in all "
                  "copies."],
    "0bsd-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                   "is hereby granted."],
    "unlicense-grant": ["This is free and unencumbered software released into the public domain."],
    "cc0-title": ["CC0 1.0 Universal"],
    "cc0-notice": ["To the extent possible under law, the author has waived all copyright and related or neighboring "
                   "rights to this work.",
                   "To the extent possible under law, the author(s) have dedicated all copyright and related and "
                   "neighboring rights to this software to the public domain worldwide."],
    "cc-by4-title": ["Attribution 4.0 International"],
    "cc-by-sa4-title": ["Attribution-ShareAlike 4.0 International"],
    "cc-by-nc4-title": ["Attribution-NonCommercial 4.0 International"],
    "rights-reserved": ["All rights reserved.", "Tous droits réservés.", "Alle Rechte vorbehalten.",
                        "Todos los derechos reservados."],
}

# Grants of the GNU licences: some notices end the sentence before they name the version.
GNU = {"gpl": ("GPL", "GNU General Public License", ["1", "2", "3"]),
       "lgpl": ("LGPL", "GNU Lesser General Public License", ["2.1", "3"]),
       "lgpl-library": ("LGPL", "GNU Library General Public License", ["2"]),
       "agpl": ("AGPL", "GNU Affero General Public License", ["3"])}
for _v in ("1", "2", "2.1", "3"):
    SENTENCES[f"version{_v}-or-later"] = [f"{_e}version {_v}{_of}, or (at your option) any later version."
                                          for _e in ("either ", "") for _of in (" of the License", "")]
    SENTENCES[f"version{_v}-only"] = [f"version {_v} of the License."]
for _key, (_, _title, _versions) in GNU.items():
    _grant = f"you can redistribute it and/or modify it under the terms of the {_title} as published by the Free Software Foundation"
    SENTENCES[f"{_key}-terms"] = [_grant]
    for _v in _versions:
        SENTENCES[f"{_key}{_v}-or-later"] = [f"{_grant}, {_s}" for _s in SENTENCES[f"version{_v}-or-later"]]
        SENTENCES[f"{_key}{_v}-only"] = [f"{_grant}, version {_v} of the License.", f"{_grant}, version {_v}."]

# Licences by the names that notices give them ("Released under the ..."), without the
# words "licence" and "version" and without a final ".0".
NAMES = {
    "MIT": ["mit", "expat"], "Apache-2.0": ["apache 2", "apache software 2", "asl 2"], "ISC": ["isc"],
    "0BSD": ["0bsd", "zero clause bsd"], "Unlicense": ["unlicense"], "MPL-2.0": ["mpl 2", "mozilla public 2"],
    "BSD-2-Clause": ["bsd 2 clause", "2 clause bsd", "simplified bsd", "freebsd"],
    "BSD-3-Clause": ["bsd 3 clause", "3 clause bsd", "new bsd", "modified bsd", "revised bsd"],
    "CC0-1.0": ["cc0", "cc0 1", "cc0 1 universal", "creative commons zero", "creative commons zero 1 universal",
                "creative commons cc0 1 universal"],
}
for _v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
    for _code, _long in {"BY": "attribution", "BY-SA": "attribution sharealike", "BY-NC": "attribution noncommercial",
                         "BY-ND": "attribution noderivatives", "BY-NC-SA": "attribution noncommercial sharealike",
                         "BY-NC-ND": "attribution noncommercial noderivatives"}.items():
        _n = _v.removesuffix(".0").replace(".", " ")
        _short = "cc " + _code.lower().replace("-", " ")
        NAMES[f"CC-{_code}-{_v}"] = [f"{_short} {_n}", *(f"{_c}{_long} {_n}{_r}" for _c in ("creative commons ", "")
                                                         for _r in ("", " international", " unported", " generic"))]
for _code, _longs, _versions in (("GPL", ["general public"], ["1.0", "2.0", "3.0"]), ("AGPL", ["affero general public"], ["3.0"]),
                                 ("LGPL", ["lesser general public", "library general public"], ["2.0", "2.1", "3.0"])):
    for _v in _versions:
        _n = _v.removesuffix(".0").replace(".", " ")
        _all = [f"{_g}{_x} {_n}" for _g in ("gnu ", "") for _x in [_code.lower(), *_longs]]
        NAMES[f"{_code}-{_v}-only"] = _all
        NAMES[f"{_code}-{_v}-or-later"] = [f"{_x} or later" for _x in _all]

# Ordered rules: a licence and the identifiers that must follow each other, most
# specific first. A rule's sentences are used up by the first rule they satisfy.
RULES = [
    ("MIT", ["mit-grant", "mit-condition", "mit-warranty"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("MIT", ["mit-notice"]),
    ("Apache-2.0", ["apache2-notice", "apache2-comply", "apache2-copy"]),
    ("Apache-2.0", ["apache2-notice"]),
    ("GPL-3.0-only", ["gpl3-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc4-notice"]),
    ("CC-BY-4.0", ["cc-by4-notice"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MPL-1.1", ["mpl1.1-title", "apache2-comply", "apache2-copy", "rights-reserved"]),
    ("MPL-1.1", ["mpl1.1-title"]),
    ("MPL-2.0", ["mpl2-title", "mpl2-notice"]),
    ("MPL-2.0", ["mpl2-title"]),
    ("MPL-2.0", ["mpl2-notice"]),
    ("Apache-2.0", ["apache2-title"]),
    ("Apache-2.0", ["apache2-grant"]),
    ("ISC", ["isc-grant"]),
    ("0BSD", ["0bsd-grant"]),
    ("Unlicense", ["unlicense-grant"]),
    ("CC0-1.0", ["cc0-title"]),
    ("CC0-1.0", ["cc0-notice"]),
    ("CC-BY-4.0", ["cc-by4-title"]),
    ("CC-BY-SA-4.0", ["cc-by-sa4-title"]),
    ("CC-BY-NC-4.0", ["cc-by-nc4-title"]),
]
for _key, (_code, _, _versions) in GNU.items():
    for _v in _versions:
        _id, _title = f"{_code}-{_v if '.' in _v else _v + '.0'}", f"{_key.removesuffix('-library')}{_v}-title"
        # A full text ends with a model notice, which says nothing about the text's own use.
        for _end in ("or-later", "only"):
            RULES[:0] = [(f"{_id}-only", [_title, f"{_key}-terms", f"version{_v}-{_end}"]),
                         (f"{_id}-only", [_title, f"{_key}{_v}-{_end}"])]
            RULES += [(f"{_id}-{_end}", [f"{_key}-terms", f"version{_v}-{_end}"]), (f"{_id}-{_end}", [f"{_key}{_v}-{_end}"])]
        RULES.append((f"{_id}-only", [_title]))
RULES += [(_id, [f"{_id}-named"]) for _id in NAMES]
# In a copyright line above a licence text, the reservation is part of that text.
RULES = [(_id, ["rights-reserved", *_rule]) for _id, _rule in RULES if _rule[0] in (
    "bsd-grant", "mit-grant", "isc-grant", "0bsd-grant")] + RULES
RULES.append(("LicenseRef-All-Rights-Reserved", ["rights-reserved"]))

_NOT_WORD = bytes(c if chr(c).isalnum() and c < 128 or c > 127 else 32 for c in range(256))
# A sentence ends with a mark before white space. Notices hold abbreviated words
# ("v. 2.0"), so a single letter before a full stop ends nothing.
_END = re.compile(rb"(?<!\b[a-z])[.!?](?=\s|$)|(?<!license-identifier)[:;](?=\s|$)|\n\s*\n")
_NUMBERING = re.compile(rb"^(?:\d{1,2}|[a-z]) (?=redistribution|neither)")


def normal_sentences(text: bytes) -> list[bytes]:
    """Sentences in lower case with single spaces between words, list numbers dropped."""
    found = (b" ".join(s.translate(_NOT_WORD).split()) for s in _END.split(text.lower()))
    return [_NUMBERING.sub(b"", s) for s in found if s]


# Every known sentence and notice has one of these, so texts without them are passed over.
_HINT = re.compile(rb"licen[cs]e|copyright|permission|redistribut|warranty|reserv|r\xc3\xa9serv|vorbehalten|public domain|"
                   rb"attribution|cc0|version [1-3]|(?:ed|able)\s+under")
_NOTICE = re.compile(rb"(?:spdx license identifier|(?:.{1,80} (?:is|are) |)(?:dual |double )?(?:licensed|released|distributed|"
                     rb"published|provided|shared|offered|available|made available) under(?: the terms(?: and conditions)? of)?"
                     rb"(?: either(?: of)?)?) (.+)")
_LATER = re.compile(rb",? or (?:at your option )?(?:any )?(?:later|newer)(?: version)?\b")
_RESERVED = re.compile(rb".{0,200}(?:copyright|\xc2\xa9|\bc\b|\b\d{4}\b).{0,200} (all rights reserved|"
                       rb"tous droits r\xc3\xa9serv\xc3\xa9s|alle rechte vorbehalten|todos los derechos reservados)")
_RESERVED_ENDS = (b"reserved", "réservés".encode(), b"vorbehalten", b"reservados")
_ENDORSE = re.compile(rb"neither the names? of .{1,200} may be used to endorse or promote products derived from this software "
                      rb"without specific prior written permission")
_BY_NAME = {n.encode(): licence for licence, texts in NAMES.items() for n in texts}
# Lines that one known sentence may be wrapped over.
_WRAPPED = 16


def _known() -> dict[bytes, str]:
    # A colon or semicolon ends a sentence, so each part of one that has them stands for the whole.
    return {s: name for name, texts in SENTENCES.items() for t in texts for s in normal_sentences(t.encode())}


def named_licenses(sentence: bytes) -> list[str]:
    """Identifiers of the licences that a notice names, such as "released under the MIT License or ..."."""
    found = _NOTICE.fullmatch(sentence)
    if not found:
        return []
    rest = re.sub(rb" (?:see|the license$).*", b"", _LATER.sub(b" or-later", found[1]))
    parts = []
    for part in re.split(rb" (?:or|and) ", rest):
        part = re.sub(rb"\b(?:the|an?|licen[cs]e|version|v|only|terms|of)\b", b" ", part.replace(b"or-later", b"or later"))
        part = b" ".join(re.sub(rb"(?<=[a-z])v(?=\d)|\bv(?=\d)", b" ", part).split())
        later = part.endswith(b" or later")
        part = re.sub(rb"(?<=\d) 0\b", b"", part)
        parts.append(_BY_NAME.get(part) or later and _BY_NAME.get(part.removesuffix(b" or later")))
    return [f"{licence}-named" for licence in parts] if all(parts) else []


def _identify(sentence: bytes, known: dict[bytes, str]) -> list[str]:
    if sentence in known:
        return [known[sentence]]
    if sentence.endswith(_RESERVED_ENDS) and _RESERVED.fullmatch(sentence):
        return ["rights-reserved"]
    if sentence.startswith(b"neither the name") and _ENDORSE.fullmatch(sentence):
        return ["bsd-endorse"]
    return named_licenses(sentence) if b"under " in sentence or b"spdx" in sentence else []


def find_sentences(text: bytes, known: dict[bytes, str]) -> list[str]:
    """Identifiers of the known sentences of ``text`` in order of position; repeats in a row count once.

    A sentence may take up a line, several lines or all up to its final mark, so
    that a heading without one doesn't hide the sentence below it.
    """
    text, found = text.lower(), []
    if not _HINT.search(text):
        return found
    for sentence in _END.split(text):
        if not _HINT.search(sentence):
            continue
        lines = [b" ".join(line.translate(_NOT_WORD).split())
                 for line in sentence.replace(b"+", b" or later ").split(b"\n")]
        lines, i = [x for x in lines if x], 0
        while i < len(lines):
            for j in range(min(len(lines), i + _WRAPPED), i, -1):
                names = _identify(_NUMBERING.sub(b"", b" ".join(lines[i:j])), known)
                if names:
                    found += names if names != found[-1:] else []
                    i = j - 1
                    break
            i += 1
    return found


def match_rules(names: list[str]) -> list[str]:
    """Licences whose rules a document's identifiers satisfy, in order of appearance."""
    found, i = [], 0
    while i < len(names):
        for licence, rule in RULES:
            if names[i:i + len(rule)] == rule:
                found.append(licence)
                i += len(rule)
                break
        else:
            i += 1
    return list(dict.fromkeys(found))


def scan_licenses(docs: DataFrame, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``license_sentences`` (identifiers in order) and ``licenses`` (what they amount to).

    A sentence may be wrapped over lines, but a line of its own also counts as
    one. A reservation of all rights is reported as ``LicenseRef-All-Rights-Reserved``. Texts without a known sentence, null and empty ones get empty lists.
    Rows are scanned alone, so repeated rows and empty tables need no care;
    columns of ``docs`` named like a new one are replaced.
    """
    def make():
        known = _known()

        def compute(batch: pa.RecordBatch) -> dict[str, object]:
            found = [find_sentences(t, known) for t in as_bytes(batch.column(text_col))]
            return {"license_sentences": found, "licenses": [match_rules(f) for f in found]}
        return compute

    return add_columns(docs, text_col, {"license_sentences": "array<string>", "licenses": "array<string>"},
                       make, keep_text)
