"""Keep or reject documents by learned, readable rules over text statistics.

``text_statistics`` counts words, symbols, repeated lines and repeated passages of whole
texts. ``learn_rules`` grows a decision list by sequential covering: each rule is a
conjunction of thresholds that starts with the best single one, gains thresholds while
they raise its precision on one part of the labelled documents, and loses the last ones
again if another part says so. Documents that a rule covers leave before the next rule
is grown. ``verdict`` turns the list into one conditional expression.

Everything runs as DataFrame expressions and small grouped counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pesoflow.llm.shared import stored

#: Words of a passage that counts as repeated when it occurs twice in a text.
PASSAGE = 8

#: What rules may compare: shares of the words or characters of a text.
MEASURES = {
    "n_words": "double(n_words)",
    "word_length": "word_chars / n_words",
    "symbol_share": "n_symbols / word_chars",
    "capital_share": "n_capitals / word_chars",
    "digit_share": "n_digits / word_chars",
    "mark_share": "n_marks / n_words",
    "repeated_line_share": "n_dup_lines / n_lines",
    "repeated_word_share": "n_repeat_words / n_words",
    "distinct_word_share": "n_distinct_words / n_words",
}


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts of each whole text.

    Words are runs without ASCII white space. n_words, word_chars (their code points),
    n_symbols (of ``#*$%&|<>``), n_lines (with a word), n_dup_lines (equal to an earlier
    one), n_repeat_words (words in passages of 8 words that occur twice or more),
    n_distinct_words, n_capitals (A-Z), n_digits and n_marks (``!?.,;:``). A missing text
    counts as an empty one. All rows and other columns stay.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_capitals", "n_digits", "n_marks"]
    only = lambda chars: f"length(regexp_replace(_text, '[^{chars}]+', ''))"
    # Hashes of 1, 2, 4 and 8 words from each word on: each step joins two neighbours.
    steps = [
        {"_text": F.coalesce(docs[text], F.lit(""))},
        {"_words": F.expr(r"array_remove(split(translate(_text, '\t\n\u000b\u000c\r', '     '), ' '), '')")},
        {"_one": F.expr("transform(_words, w -> xxhash64(w))"), "_n": F.expr("size(_words)"), "_chars": F.expr("length(array_join(_words, ''))")},
        {"_two": F.expr("zip_with(_one, slice(_one, 2, _n), (a, b) -> xxhash64(a, b))")},
        {"_four": F.expr("zip_with(_two, slice(_two, 3, _n), (a, b) -> xxhash64(a, b))")},
        {"_eight": F.expr(f"slice(zip_with(_four, slice(_four, 5, _n), (a, b) -> xxhash64(a, b)), 1, greatest(_n - {PASSAGE - 1}, 0))")},
        {"_sorted": F.expr("if(size(array_distinct(_eight)) < size(_eight), array_sort(transform(_eight, (h, i) -> struct(h, i))), null)")},
        {"_again": F.expr("array_sort(filter(transform(_sorted, (p, k) -> if(p.h = get(_sorted, k - 1).h or p.h = get(_sorted, k + 1).h, p.i, null)), i -> i is not null))")},
        {"_lines": F.expr(r"filter(split(_text, '\n'), x -> length(btrim(x, ' \t\u000b\u000c\r')) > 0)")},
        {
            "n_words": F.expr("_n"),
            "word_chars": F.expr("_chars"),
            "n_symbols": F.expr(only("#*$%&|<>")),
            "n_lines": F.expr("size(_lines)"),
            "n_dup_lines": F.expr("size(_lines) - size(array_distinct(_lines))"),
            "n_repeat_words": F.expr(f"coalesce(aggregate(transform(_again, (i, k) -> least({PASSAGE}, coalesce(get(_again, k + 1) - i, {PASSAGE}))), 0, (a, x) -> a + x), 0)"),
            "n_distinct_words": F.expr("size(array_distinct(_one))"),
            "n_capitals": F.expr(only("A-Z")),
            "n_digits": F.expr(only("0-9")),
            "n_marks": F.expr(only("!?.,;:")),
        },
    ]
    # Columns of docs that have the name of a step step aside until the end.
    aside = {c: f"_kept{c}" for c in docs.columns if any(c in step for step in steps[:-1])}
    out = docs.withColumnsRenamed(aside)
    for step in steps:
        # A generator of one row: unlike a projection, later steps and filters can't repeat its work.
        out = out.select(*(f"`{c}`" for c in out.columns if c not in step), F.inline(F.array(F.struct(*(c.alias(name) for name, c in step.items())))))
    others = (F.col(f"`{aside.get(c, c)}`").alias(c) for c in docs.columns if c not in counts)
    return out.select(*others, *(F.col(c).cast("long").alias(c) for c in counts))


def base_failed() -> Column:
    """Under 20 words, or over 30 percent of the words in repeated passages."""
    return F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")


@dataclass(frozen=True)
class Threshold:
    """One comparison of a measure: at most, or over, a limit."""

    measure: str
    over: bool
    limit: float

    def sql(self) -> str:
        return f"coalesce({MEASURES[self.measure]}, 0) {'>' if self.over else '<='} double('{self.limit!r}')"


Rule = tuple[Threshold, ...]


def _holds(rule: Rule) -> Column:
    condition = F.lit(True)
    for t in rule:
        condition = condition & (F.col(t.measure) > t.limit if t.over else F.col(t.measure) <= t.limit)
    return condition


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    most_documents: int = 20_000,
    most_rules: int = 8,
    most_thresholds: int = 3,
    precision: float = 0.97,
    cuts: int = 32,
) -> list[Rule]:
    """Rules that find documents of quality 0 among those that pass the base rules.

    labels has doc_id and quality (0 or 1; of repeated labels the higher counts, missing
    ones are left out). At most ``most_documents`` labelled documents are used, those with
    the least hash of their id. A rule needs the wanted precision on the documents held
    out for pruning; without labels there are no rules.
    """
    chosen = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("_quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents)
    known = text_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).where(~base_failed())
    rows = stored(
        known.select(
            (F.col("_quality") == 0).alias("bad"),
            (F.abs(F.xxhash64(F.col("doc_id"), F.lit("part"))) % 3 == 0).alias("prune"),
            *(F.expr(f"coalesce({sql}, 0)").cast("double").alias(name) for name, sql in MEASURES.items()),
        ),
        "labelled-statistics",
    )
    names = list(MEASURES)
    steps = [i / cuts for i in range(1, cuts)]
    quantiles = rows.agg(*(F.percentile_approx(m, steps, 10_000).alias(m) for m in names)).first()
    # Halfway between values that occur, so that a rule leaves room for values not seen.
    limits = {m: [(a + b) / 2 for a, b in pairwise(sorted(set(quantiles[m] or ())))] for m in names}
    # The place of each measure among its limits: the number of limits below it.
    places = F.array(*(F.struct(F.lit(m).alias("measure"), sum((F.when(F.col(m) > x, 1).otherwise(0) for x in limits[m]), F.lit(0)).alias("place")) for m in names))
    rows = stored(rows.withColumn("places", places), "labelled-places")

    rules: list[Rule] = []
    left = F.lit(True)
    while len(rules) < most_rules:
        rule = _grow(rows.where(left & ~F.col("prune")), limits, most_thresholds)
        rule = _pruned(rows.where(left & F.col("prune")), rule, precision)
        if not rule:
            break
        rules.append(rule)
        left = left & ~_holds(rule)
    return rules


def _grow(rows: DataFrame, limits: dict[str, list[float]], most: int) -> Rule:
    """Add thresholds one by one, each with the largest gain of information."""
    rule: Rule = ()
    while len(rule) < most:
        counted = rows.where(_holds(rule)).select("bad", F.explode("places").alias("p")).groupBy("p.measure", "p.place")
        counts: dict[str, dict[int, tuple[int, int]]] = {}
        for r in counted.agg(F.sum(F.col("bad").cast("long")).alias("bad"), F.count("*").alias("n")).collect():
            counts.setdefault(r.measure, {})[r.place] = (r.bad, r.n)
        best, found = 0.0, None
        for measure, at in sorted(counts.items()):
            bad, n = (sum(x[k] for x in at.values()) for k in (0, 1))
            below_bad = below = 0
            for place, limit in enumerate(limits[measure]):
                below_bad, below = below_bad + at.get(place, (0, 0))[0], below + at.get(place, (0, 0))[1]
                for over, (hit, size) in ((False, (below_bad, below)), (True, (bad - below_bad, n - below))):
                    gain = hit * ((hit + 1) / (size + 2) - (bad + 1) / (n + 2))
                    if size < n and gain > best + 1e-9:
                        best, found = gain, Threshold(measure, over, limit)
        if found is None:
            break
        rule = (*rule, found)
    return rule


def _pruned(rows: DataFrame, rule: Rule, precision: float) -> Rule:
    """The start of a rule that rejects most bad documents with the wanted precision."""
    if not rule:
        return ()
    starts = [rule[: k + 1] for k in range(len(rule))]
    columns = [F.sum(F.when(_holds(r), x).otherwise(0)) for r in starts for x in (F.lit(1), F.col("bad").cast("int"))]
    counts = [x or 0 for x in rows.agg(*columns).first()]
    fits = [(bad, -len(r), r) for r, n, bad in zip(starts, counts[::2], counts[1::2], strict=True) if bad and bad >= precision * n]
    return max(fits, key=lambda x: x[:2])[2] if fits else ()


def verdict(rules: list[Rule]) -> Column:
    """Ordered conditions on text_statistics: false for the base rules or a learned one."""
    kept = F.when(base_failed(), False)
    for rule in rules:
        kept = kept.when(F.expr(" and ".join(t.sql() for t in rule)), False)
    return kept.otherwise(True)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their own columns."""
    rules = learn_rules(docs, labels)
    packed = docs.select(F.struct("*").alias("_whole"), docs["text"])
    return text_statistics(packed).where(verdict(rules)).select("_whole.*")
