"""Find and redact personal data and credentials in texts.

E-mail addresses, IP addresses, payment cards and international phone numbers have fixed
patterns and are always found. Generators with a high recall then propose further spans,
which may overlap: numbers written like local phone numbers, addresses spelled out with
"at" and "dot", values assigned to a name, account and identity numbers. Boosted trees
score each by its format and the words around it. A span above its kind's threshold is
taken, best first, unless it overlaps one that was taken before.

The trees learn from sentences that ``labelled_examples`` composes; half of them set the
thresholds, at the lowest score that keeps the wanted precision.
"""

from __future__ import annotations

import functools
import math
import random
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pesoflow.llm.boosted_trees import BoostedTrees


class Span(NamedTuple):
    """A found piece of text in code points, end exclusive."""

    kind: str
    start: int
    end: int


#: The kinds in the order of their names in results; the first four have fixed patterns.
KINDS = ("email", "ip", "card", "phone", "secret", "account", "identity")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start where a run of digits does, as the rest is the same from there.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile("[0-9]")


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        local = text[free:at]
        start = free + len(local.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield Span("email", start, domain.end())
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def fixed_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start and then in the order of KINDS."""
    spans = list(_emails(text))
    if _DIGITS.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
                spans.append(Span("ip", *m.span()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                spans.append(Span("card", *m.span()))
        for m in _PHONE.finditer(text):
            if 10 <= len(_DIGITS.findall(m[0])) <= 15:
                spans.append(Span("phone", *m.span()))
    return _in_order(spans)


def _in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


# Each generator: kind, pattern (its last group, or else all of it, is the span).
_GENERATORS = [
    ("phone", re.compile(r"(?<![\w.,$€£#/-])\(?[0-9]{2,5}\)?(?:[ ./-][0-9]{2,4}){2,4}(?![\w%])")),
    ("identity", re.compile(r"(?<![\w.,-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])")),
    ("account", re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")),
    ("email", re.compile(r"(?<!\w)[\w.-]{1,64} ?[\[({]? ?(?:at|AT|@) ?[\])}]? ?[\w-]{1,64}(?: ?[\[({]? ?(?:dot|DOT|\.(?! [A-Z])) ?[\])}]? ?[a-zA-Z]{2,12}){1,3}(?!\w)")),
    ("secret", re.compile(r"[=:] ?[\"']?([A-Za-z0-9+/_!@#$^&*-]{8,})")),
]

_SPELLED = re.compile(r"[\[({ ](?:dot|DOT|at|AT)[\])}]| (?:dot|DOT) |[\[({ ]@|@[\])} ]| (?:at|AT) (?=[\w-]{1,64}\.[a-zA-Z]{2})")

# Words near a value that speak for a kind, or against personal data.
_CUES = {
    "phone": {"phone", "tel", "telephone", "mobile", "cell", "call", "fax", "whatsapp", "telefon", "teléfono", "téléphone", "móvil", "rufen", "appelez"},
    "email": {"mail", "email", "e-mail", "contact", "write", "reach", "kontakt", "correo", "contacto", "courriel"},
    "secret": {"password", "passwd", "pwd", "pass", "secret", "token", "key", "api_key", "apikey", "access_key", "auth", "credential", "bearer", "passwort", "contraseña"},
    "account": {"iban", "account", "konto", "cuenta", "compte", "bank", "transfer"},
    "identity": {"ssn", "social", "security", "insurance", "taxpayer", "identity"},
    "other": {"order", "invoice", "version", "page", "pages", "isbn", "issn", "part", "serial", "commit", "sha", "hash", "md5", "checksum", "revision", "build", "score", "date", "chapter", "figure", "model", "item", "url", "http", "https", "ref", "id", "color", "size", "total", "results"},
}
_WORD = re.compile(r"[^\W\d]+(?:[-_][^\W\d]+)*")


def proposals(text: str) -> list[Span]:
    """Spans that may be personal data; they can overlap."""
    found = []
    digits, marks = _DIGITS.search(text) is not None, "=" in text or ":" in text
    for kind, pattern in _GENERATORS:
        if kind == "email":
            found += [Span(kind, start, end) for start, end in _spelled_addresses(text, pattern)]
        elif marks if kind == "secret" else digits:
            found += [Span(kind, *m.span(m.lastindex or 0)) for m in pattern.finditer(text)]
    return found


def _spelled_addresses(text: str, pattern: re.Pattern) -> Iterator[tuple[int, int]]:
    """Matches around a separate "dot", a bracketed "at", an "@" beside a space or bracket, or
    an "at" before a dotted name, which are rare in prose."""
    last = 0
    for m in _SPELLED.finditer(text):
        if m.start() >= last and (found := next((x for x in pattern.finditer(text, max(last, m.start() - 140), m.end() + 140) if x.end() > m.start()), None)):
            last = found.end()
            yield found.span()


def features(text: str, span: Span) -> list[float]:
    """Format of the span, and the words up to 40 code points before and 20 after it."""
    value = text[span.start : span.end]
    size = len(value)
    counts = Counter(value)
    before = _WORD.findall(text[max(0, span.start - 40) : span.start].lower())[-4:]
    near = {*before, *_WORD.findall(text[span.end : span.end + 20].lower())[:2]}
    digits = sum(c.isdigit() for c in value)
    groups = re.split(r"[^0-9]+", value)
    return [
        *(float(span.kind == k) for k in KINDS),
        *(float(bool(near & words)) for words in _CUES.values()),
        float(bool(before) and before[-1] in _CUES.get(span.kind, ())),
        float(bool(before) and before[-1] in _CUES["other"]),
        size,
        digits,
        digits / size,
        sum(c.isupper() for c in value) / size,
        -sum(n / size * math.log2(n / size) for n in counts.values()),
        len(groups),
        max(map(len, groups)),
        min(map(len, groups)),
        len(set(value) & set(" .-/()")),
        float(bool(re.search(r"(?:19|20)\d\d", value)) and digits <= 8),
        float(value[0] == "("),
        float("@" in value),
        float("." in value),
        float(text[max(0, span.start - 2) : span.start].strip()[-1:] in ("=", ":", '"', "'")),
    ]


def labelled_examples(n: int, seed: int = 7) -> list[tuple[str, Span, bool]]:
    """Sentences with one value each, and whether the value is personal; all made up."""
    rng = random.Random(seed)
    pick = rng.choice
    number = lambda k: "".join(pick("0123456789") for _ in range(k))
    letters = lambda k, a: "".join(pick(a) for _ in range(k))
    syllables = ["an", "be", "cor", "del", "en", "fir", "gan", "hol", "is", "ker", "lu", "mon", "ner", "os", "per", "que", "ren", "sta", "tion", "ung"]
    word = lambda: "".join(pick(syllables) for _ in range(rng.randint(1, 3)))
    hexes = "0123456789abcdef"
    mixed = "ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz23456789"

    def phone() -> str:
        s = pick(" .-")
        return pick([f"({number(3)}) {number(3)}{pick('-. ')}{number(4)}", f"{number(3)}{s}{number(3)}{s}{number(4)}", f"0{number(2)}{s}{number(3)}{s}{number(4)}"])

    def address() -> str:
        at, dot = pick([(" at ", " dot "), (" [at] ", " [dot] "), ("(at)", "(dot)"), (" AT ", " DOT "), (" @ ", "."), (" at ", ".")])
        return f"{word()}{at}{word()}{dot}{pick(['com', 'org', 'net', 'de', 'fr'])}"

    def account() -> str:
        return f"{letters(2, 'DEFRSGBNLIT')}{number(2)} {' '.join(number(4) for _ in range(rng.randint(3, 5)))}{pick(['', ' ' + number(2)])}"

    personal = {
        "phone": (phone, _CUES["phone"]),
        "email": (address, _CUES["email"]),
        "secret": (lambda: pick([letters(rng.randint(12, 40), hexes), letters(rng.randint(10, 40), mixed)]), _CUES["secret"]),
        "account": (account, _CUES["account"]),
        "identity": (lambda: f"{number(3)}-{number(2)}-{number(4)}", _CUES["identity"]),
    }
    harmless = {
        "phone": lambda: pick([f"{number(2)}.{number(2)}.20{number(2)}", f"20{number(2)}-{number(2)}-{number(2)}", f"{number(3)} {number(3)} {number(3)}", f"{number(2)}/{number(2)}/{number(4)}", f"{number(3)}-{number(2)}-{number(4)}-{number(2)}"]),
        "email": lambda: f"{word()} at {word()}{pick([' dot ', ' . ', '.'])}{word()[:6]}",
        "secret": lambda: pick([f"{word()}-{word()}", f"//{word()}/{word()}/{word()}", letters(rng.randint(8, 40), hexes), word() + word(), number(rng.randint(8, 12))]),
        "account": lambda: f"{letters(2, 'ABCXYZ')}{number(2)}{letters(12, 'ABCDEFXYZ0123456789')}",
        "identity": lambda: f"{number(3)}-{number(2)}-{number(4)}",
    }
    out = []
    for _ in range(n):
        kind = pick(list(personal))
        good = rng.random() < 0.5
        make, cues = personal[kind]
        value = make() if good else harmless[kind]()
        named = not good or kind in ("secret", "identity") or rng.random() < 0.5
        cue = pick(sorted(cues if good else _CUES["other"])) if named and (good or rng.random() < 0.6) else word()
        mark = pick(["=", ": ", " = \"", ":"]) if kind == "secret" else pick([" ", ": ", " "])
        before = f"{' '.join(word() for _ in range(rng.randint(0, 6)))} {cue}{mark}"
        text = f"{before}{value} {' '.join(word() for _ in range(rng.randint(0, 5)))}."
        out.append((text, Span(kind, len(before), len(before) + len(value)), good))
    return out


class SpanModel:
    """Scores proposed spans; a threshold for each kind comes from examples held out."""

    def __init__(self, trees: BoostedTrees, thresholds: dict[str, float]):
        self._trees, self.thresholds = trees, thresholds

    @classmethod
    def trained(cls, examples: int = 4000, precision: float = 0.99) -> SpanModel:
        rows = labelled_examples(examples)
        half = examples // 2
        trees = BoostedTrees().fit(np.array([features(t, s) for t, s, _ in rows[:half]]), np.array([float(y) for *_, y in rows[:half]]))
        thresholds = {}
        for kind in KINDS:
            scored = sorted(((trees.probability(features(t, s)), y) for t, s, y in rows[half:] if s.kind == kind), reverse=True)
            thresholds[kind], right = 1.0, 0
            for n, (score, good) in enumerate(scored, 1):
                right += good
                if right >= precision * n:
                    thresholds[kind] = max(0.5, score)
        return cls(trees, thresholds)

    def find(self, text: str) -> list[Span]:
        """Fixed and added spans of a text, in order."""
        spans = fixed_spans(text)
        taken = _Taken(spans)
        scored = [(self._trees.probability(features(text, s)), s) for s in proposals(text) if taken.place(s) is not None]
        for score, span in sorted(scored, key=lambda x: (-x[0], x[1])):
            if score >= self.thresholds[span.kind] and (at := taken.place(span)) is not None:
                taken.add(at, span)
                spans.append(span)
        return _in_order(spans)


class _Taken:
    """The parts of a text that spans cover, disjoint and in order."""

    def __init__(self, spans: list[Span]):
        self._starts: list[int] = []
        self._ends: list[int] = []
        for span in spans:  # by start
            if self._ends and span.start < self._ends[-1]:
                self._ends[-1] = max(self._ends[-1], span.end)
            else:
                self.add(len(self._starts), span)

    def place(self, span: Span) -> int | None:
        """Where a span would go; None if it overlaps a covered part."""
        at = bisect_left(self._starts, span.end)
        return None if at and self._ends[at - 1] > span.start else at

    def add(self, at: int, span: Span) -> None:
        self._starts.insert(at, span.start)
        self._ends.insert(at, span.end)


@functools.cache
def default_model() -> SpanModel:
    """The model with its standard training; it is fitted once a process."""
    return SpanModel.trained()


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def personal_spans(docs: DataFrame, text: str = "text", model: SpanModel | None = None) -> DataFrame:
    """Add two arrays of (kind, start, end): ``fixed`` (fixed patterns) and ``personal`` (all spans).

    Positions are code points, end exclusive; the arrays are by start, then in the order
    of KINDS. Missing and empty texts have no spans. All rows and other columns stay; columns
    with the new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model or default_model())
    kind = "array<struct<kind: string, start: long, end: long>>"

    @F.arrow_udf(f"fixed {kind}, personal {kind}")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            fixed, spans = [], []
            for value in batch:
                t = value.as_py() or ""
                fixed.append([s._asdict() for s in fixed_spans(t)])
                spans.append([s._asdict() for s in shared.value.find(t)])
            yield pa.StructArray.from_arrays([pa.array(fixed, _SPANS), pa.array(spans, _SPANS)], ["fixed", "personal"])

    found = docs.withColumn("_found", find(docs[text]))
    return found.withColumns({name: F.col(f"_found.{name}") for name in ("fixed", "personal")}).drop("_found")


def redact(docs: DataFrame, text: str = "text", model: SpanModel | None = None) -> DataFrame:
    """Replace each span of personal data by its kind in brackets, such as ``[EMAIL]``.

    Overlapping spans become one mark. Texts without personal data stay as they are; a
    column n_chars is counted anew.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model or default_model())

    @F.arrow_udf("string")
    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([v.as_py() and redacted(v.as_py(), shared.value.find(v.as_py())) for v in batch], pa.string())

    out = docs.withColumn(text, clean(docs[text]))
    return out.withColumn("n_chars", F.char_length(text).cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def redacted(text: str, spans: list[Span]) -> str:
    """The text with marks in place of the spans."""
    parts, at = [], 0
    for span in spans:
        if span.start >= at:
            parts += [text[at : span.start], f"[{span.kind.upper()}]"]
        at = max(at, span.end)
    return "".join([*parts, text[at:]])
