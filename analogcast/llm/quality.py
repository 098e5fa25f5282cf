"""Line-first cleaning: judge each line, drop the bad ones, then judge what is left."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame

from analogcast.llm.common import add_columns, as_bytes

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
# Share of a document's word characters that line cleaning may remove.
MAX_LOST = 0.5

# Punctuation: a line fails if runs of marks or symbols follow many of its words.
_SHOUTS = re.compile(r"[!?]{2,}|[#*$%&<>=~^_\\]{2,}")
# Navigation: menu entries stand between bars, arrows, bullets or slashes.
_SEPARATORS = re.compile(r"(?:^|\s)(?:[|»›•·→]|>{1,2}|/{1,2})(?=\s|$)")
# Boilerplate: phrases of page furniture in four languages, matched in lower-cased lines.
# A line fails if they make up most of its words, so prose may speak of such things.
_PHRASES = [
    r"(?:(?:copyright|©|\(c\)).{0,80})?(?:all rights reserved|tous droits réservés|alle rechte vorbehalten|"
    r"todos los derechos reservados)",
    # English
    r"(?:we|(?:this|our) (?:web)?site) uses? cookies(?: on (?:this|our) (?:web)?site| to (?:improve|enhance|give|"
    r"offer|ensure|provide|personali[sz]e)\b.*)?", r"(?:accept|reject|allow|manage) (?:all )?(?:our )?cookies",
    r"cookie (?:policy|settings|preferences)", r"(?:read |see )?(?:our )?privacy policy", r"terms (?:of (?:use|service)|and conditions)",
    r"(?:please )?enable javascript(?: (?:to|in) .*)?", r"javascript is disabled(?: in your browser)?",
    r"skip to (?:main )?(?:content|navigation)", r"(?:sign|log) in(?: to (?:continue|comment|reply|your account))?",
    r"(?:subscribe to|sign up for) our (?:\w+ )?(?:newsletter|channel|mailing list)",
    r"share (?:this (?:article|page|post|story)|on (?:facebook|twitter|x|linkedin|whatsapp|pinterest|reddit))",
    r"read more", r"back to top", r"click here(?: (?:to|for) .*)?", r"add to (?:cart|basket)", r"lorem ipsum.*",
    # French
    r"(?:nous utilisons|ce site utilise) des cookies(?: (?:pour|afin) .*)?", r"(?:accepter|refuser|gérer) (?:tous )?les cookies",
    r"politique de (?:confidentialité|cookies)", r"conditions (?:générales )?d['’]utilisation", r"mentions légales",
    r"(?:veuillez )?activer javascript(?: pour .*)?", r"aller au contenu(?: principal)?", r"se connecter", r"connectez-vous",
    r"(?:abonnez-vous|inscrivez-vous) à notre (?:newsletter|lettre d['’]information)", r"lire la suite", r"en savoir plus",
    r"retour en haut(?: de (?:la )?page)?", r"cliquez ici(?: pour .*)?", r"ajouter au panier",
    r"partager (?:cet article|cette page|sur (?:facebook|twitter|x|linkedin|whatsapp))",
    # German
    r"(?:wir verwenden|wir nutzen|diese (?:web)?seite (?:verwendet|nutzt)) cookies(?:,? um .*)?",
    r"(?:alle )?cookies (?:akzeptieren|ablehnen|zulassen)", r"cookie-(?:richtlinie|einstellungen)", r"datenschutz(?:erklärung)?",
    r"nutzungsbedingungen", r"impressum", r"(?:bitte )?(?:aktivieren sie javascript|javascript aktivieren)",
    r"(?:zum|direkt zum) (?:haupt)?inhalt(?: springen)?", r"(?:jetzt )?(?:anmelden|einloggen)", r"newsletter abonnieren",
    r"(?:weiterlesen|mehr lesen|mehr erfahren)", r"(?:zurück )?nach oben", r"(?:hier klicken|klicken sie hier)(?:,? um .*)?",
    r"in den warenkorb", r"(?:artikel|seite|beitrag|auf (?:facebook|twitter|x|linkedin|whatsapp)) teilen",
    # Spanish
    r"(?:utilizamos|usamos|este sitio (?:web )?(?:utiliza|usa)) cookies(?: para .*)?",
    r"(?:aceptar|rechazar|gestionar) (?:todas )?(?:las )?cookies", r"política de (?:privacidad|cookies)",
    r"(?:términos|condiciones) (?:de (?:uso|servicio)|y condiciones)", r"aviso legal", r"(?:por favor )?(?:active|habilite) javascript",
    r"(?:ir|saltar) al contenido(?: principal)?", r"iniciar sesión", r"suscríbete a nuestr[oa] (?:newsletter|boletín)",
    r"(?:leer|ver|saber) más", r"volver arriba", r"ha(?:z|ga) clic aquí(?: para .*)?", r"añadir al carrito",
    r"compartir (?:este artículo|esta página|en (?:facebook|twitter|x|linkedin|whatsapp))",
]
_BOILERPLATE = re.compile(rf"(?<!\w)(?:{'|'.join(_PHRASES)})(?!\w)")
_BOILERPLATE_WORDS = 25
_WORD = re.compile(r"\w+")

# Words with a run of marks behind them, which no code or markup has in number.
_LOUD = re.compile(r"(?<!\S)[^\s!?#$%&*]+(?:[!?]{2,}|[#$%&*]{3,})(?!\S)")
# Code, table rows, headings, emphasis and rulers use marks that count as junk in prose.
_MARKUP = re.compile(
    r"\s*(?:\|.*\||([=~^*_#-])\1*|#{1,6}\s+[^\s#*$%&<>=].*|(={2,6})\s*\w.*\2|[)\]}]+[;,)]*)\s*$|"
    r".*(?:[{};]\s*$|\w\([^()]*\)|[\w)\]\"'] (?:[=!<>]=|&&|\|\||[-=]>|[-+*/|&]=|<<|>>|=) [\w(\[{\"'!&*-]|"
    r"\w(?:[=!<>]=|&&|\|\||->|::)\w|"
    r"</?[a-zA-Z][^<>]*>|\s--?[a-z][\w-]*(?:\s|$)|(\*\*|__|~~)\w[^*_~]*\3)")
_TABLE_RULE = re.compile(r"\s*\|?\s*:?-{3,}:?\s*(?:\|\s*:?-{3,}:?\s*)+\|?\s*$")
# A line counts as repeated junk beyond this many copies, if they are also over a
# tenth of the lines. Refrains and stock phrases stay below.
REFRAINS = 10


def line_fault(line: str) -> str | None:
    """The first rule that ``line`` breaks: punctuation, navigation or boilerplate.

    Lines of code and markup break neither of the first two.
    """
    words = line.split()
    if not words:
        return None
    bars = len(_SEPARATORS.findall(line))
    shouts = 5 * len(_SHOUTS.findall(line)) > len(words)
    if shouts and 5 * len(_LOUD.findall(line)) > len(words):
        return "punctuation"
    if (shouts or bars >= 2 and 5 * bars >= len(words)) and not _MARKUP.match(line):
        return "punctuation" if shouts else "navigation"
    if len(words) <= _BOILERPLATE_WORDS:
        lower = line.lower()
        found = sum(len(_WORD.findall(m[0])) for m in _BOILERPLATE.finditer(lower))
        if found and 2 * found > len(_WORD.findall(lower)):
            return "boilerplate"
    return None


def marked_lines(lines: list[str]) -> set[int]:
    """Places of lines in closed code fences and in tables with a rule below their heads."""
    fences = [i for i, x in enumerate(lines) if x.lstrip().startswith("```")]
    found = {i for start, end in zip(fences[::2], fences[1::2]) for i in range(start, end + 1)}
    for i, line in enumerate(lines):
        if "---" in line and _TABLE_RULE.match(line):
            end = i + 1
            while end < len(lines) and "|" in lines[end]:
                end += 1
            found.update(range(max(0, i - 1), end))
    return found


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated 5-word windows."""
    words = text.encode("utf-8", "surrogatepass").split()
    n = len(words)
    chars = len(text) - sum(map(text.count, SPACES))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    windows = list(zip(words, words[1:], words[2:], words[3:], words[4:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen, end = Counter(windows), 0
        for i, w in enumerate(windows):
            if seen[w] > 1:
                repeated += i + 5 - max(i, end)
                end = i + 5
    return n, chars, symbols, len(lines) - len(set(lines)), repeated


def clean_lines(text: str, max_lost: float = MAX_LOST) -> tuple[str, bool]:
    """The text without its bad lines, and whether enough of it is left.

    Code and tables stay whole. Repeated lines stay too, unless one line fills much of
    the text: of that, the first copy is kept.
    """
    lines = text.split("\n")
    marked, copies = marked_lines(lines), Counter(lines)
    kept, left, total, seen = [], 0, 0, set()
    for i, line in enumerate(lines):
        size = len("".join(line.split()))
        total += size
        if size and i not in marked:
            many = copies[line] > max(REFRAINS, len(lines) / 10)
            if many and line in seen and not _MARKUP.match(line) or line_fault(line):
                continue
            seen.add(line)
        left += size
        kept.append(line)
    return "\n".join(kept), total > 0 and total - left <= max_lost * total


def quality_rules(docs: DataFrame, text_col: str = "text", max_lost: float = MAX_LOST,
                  keep_text: bool = True) -> DataFrame:
    """Add counts, the cleaned text and the verdict ``kept`` to every row of ``docs``.

    A document fails outright (``base_failed``) with fewer than ten words or with
    over a fifth of its words in repeated 5-word windows. The others are cleaned
    line by line and fail if more than ``max_lost`` of their characters go.
    A null or empty text has no words and fails; its ``cleaned`` is empty. Rows
    are judged alone, so repeated rows, ties and empty tables need no care, and
    columns of ``docs`` named like a new one are replaced.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def make():
        def compute(batch: pa.RecordBatch) -> dict[str, object]:
            texts = [t.decode("utf-8", "replace") for t in as_bytes(batch.column(text_col))]
            counts = [text_counts(t) for t in texts]
            out: dict[str, object] = dict(zip(names, zip(*counts)))
            failed = [c[0] < 10 or 100 * c[4] > 20 * c[0] for c in counts]
            cleaned = [clean_lines(t, max_lost) for t in texts]
            return out | {"base_failed": failed, "cleaned": [c[0] for c in cleaned],
                          "kept": [ok and not bad for (_, ok), bad in zip(cleaned, failed)]}
        return compute

    columns = dict.fromkeys(names, "long") | {"base_failed": "boolean", "cleaned": "string",
                                             "kept": "boolean"}
    return add_columns(docs, text_col, columns, make, keep_text)
