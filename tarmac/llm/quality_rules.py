"""Quality rules: text statistics as Spark expressions, and decision lists learnt on them.

Everything here is DataFrame work: no Python runs on the executors. A decision list is a series
of rules, each a conjunction of thresholds on the statistics, that reject a text when they hold.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import labelled_sample, stored

_WHITE = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 5

#: The statistics a rule may test, from the counted columns.
RATES = {
    "symbol_rate": "n_symbols / greatest(word_chars, 1)",
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "dup_line_rate": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_rate": "n_repeat_words / greatest(n_words, 1)",
    "upper_rate": "n_upper / greatest(word_chars, 1)",
    "shout_rate": "n_shouts / greatest(n_words, 1)",
    "log_words": "ln(1 + n_words)",
}


def _without(text: str, marks: str) -> Column:
    return F.char_length(F.translate(text, marks, ""))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with long counts of each whole text; a null text counts as empty.

    ``n_words`` (words are runs of characters other than space and the five control characters of
    white space), ``word_chars`` (their characters), ``n_symbols`` (of ``#*$%&|<>``), ``n_lines``
    (lines that hold a word), ``n_dup_lines`` (those equal to an earlier line), ``n_repeat_words``
    (words in five-word windows found at least twice in the text, first ones included),
    ``n_upper`` (of A to Z) and ``n_shouts`` (exclamation and question marks). Words and windows
    are compared by 64-bit hashes. Columns of ``docs`` with these names are replaced.
    """
    text = docs.drop("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper", "n_shouts")
    kept = text.columns
    lines = F.filter(F.split("_text", "\n"), lambda x: F.char_length(F.translate(x, _WHITE, "")) > 0)
    counted = text.withColumn("_text", F.coalesce("text", F.lit(""))).withColumns({
        "_words": F.transform(F.array_remove(F.split("_text", f"[{_WHITE}]+"), ""), lambda w: F.xxhash64(w)),
        "_lines": lines,
        "word_chars": _without("_text", _WHITE).cast("long"),
        "n_symbols": (F.char_length("_text") - _without("_text", _SYMBOLS)).cast("long"),
        "n_upper": (F.char_length("_text") - _without("_text", _UPPER)).cast("long"),
        "n_shouts": (F.char_length("_text") - _without("_text", "!?")).cast("long"),
    }).drop("_text")
    last = F.size("_words") - WINDOW
    at = lambda i: F.get("_words", i)
    windows = counted.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(at(i + j) for j in range(WINDOW))))),
    }).drop("_words", "_lines")
    # Only texts that repeat a window need their windows sorted to find out where.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = windows.withColumn("_ordered", F.when(repeats, F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("_windows")
    same = lambda x, i: x["h"].eqNullSafe(F.get("_ordered", i)["h"])
    again = F.filter("_ordered", lambda x, i: same(x, i + 1) | same(x, i - 1))
    places = ordered.withColumn("_places", F.array_sort(F.transform(again, lambda x: x["i"]))).drop("_ordered")
    covered = F.transform("_places", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_places", i + 1) - p, F.lit(WINDOW))))
    n_repeat = F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long")
    return places.withColumn("n_repeat_words", n_repeat).select(*kept, "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper", "n_shouts")


@dataclass(frozen=True)
class Condition:
    """A threshold on one statistic; ``above`` says on which side it holds."""

    rate: str
    threshold: float
    above: bool

    def holds(self) -> Column:
        return _value(self.rate) > self.threshold if self.above else _value(self.rate) <= self.threshold


def matches(rule: tuple[Condition, ...]) -> Column:
    return reduce(lambda a, b: a & b, (c.holds() for c in rule))


def rejected_by(rules: list[tuple[Condition, ...]]) -> Column:
    """The number of the first rule that holds for a measured text, from 0; null if none does."""
    return reduce(lambda rest, x: F.when(matches(x[1]), x[0]).otherwise(rest), reversed(list(enumerate(rules))), F.lit(None).cast("int"))


def _value(rate: str) -> Column:
    return F.expr(RATES[rate])


def _thresholds(rows: DataFrame, cuts: int) -> dict[str, list[float]]:
    """Quantiles of each rate over all texts and over the bad ones, whose faults may be rare."""
    at = [0.01, *(i / cuts for i in range(1, cuts)), 0.99]
    bad = F.col("label") == 0
    found = rows.agg(*(F.percentile_approx(F.when(c, _value(n)), at, 10_000).alias(f"{n}_{k}") for n in RATES for k, c in enumerate((F.lit(True), bad)))).first()
    return {n: sorted({*(found[f"{n}_0"] or ()), *(found[f"{n}_1"] or ())}) for n in RATES}


def _binned(rows: DataFrame, thresholds: dict[str, list[float]]) -> DataFrame:
    """``rows`` with ``bins``: for each rate, how many thresholds lie below the row's value."""
    below = lambda n: F.size(F.filter(F.array(*map(F.lit, thresholds[n])), lambda t: t < _value(n)))
    return rows.withColumn("bins", F.array(*(F.struct(F.lit(n).alias("rate"), below(n).alias("bin")) for n in RATES)))


def _candidates(rows: DataFrame, thresholds: dict[str, list[float]]) -> list[tuple[Condition, int, int]]:
    """Every one-condition rule with the bad and good rows that it holds for."""
    cells = rows.select("label", F.explode("bins").alias("b")).groupBy("b.rate", "b.bin", "label").count().collect()
    held = {n: [[0] * (len(t) + 1) for _ in (0, 1)] for n, t in thresholds.items()}
    for c in cells:  # a few dozen bins of each rate
        held[c["rate"]][c["label"]][c["bin"]] = c["count"]
    return [
        (Condition(n, float(t), above), *(sum(h[i + 1 :]) if above else sum(h[: i + 1]) for h in held[n]))
        for n, ts in thresholds.items() for i, t in enumerate(ts) for above in (True, False)
    ]


def _counts(rows: DataFrame, rules: list[tuple[Condition, ...]]) -> list[tuple[int, int]]:
    """Bad and good rows that each rule holds for, in one pass."""
    found = rows.agg(*(F.count_if(matches(r) & (F.col("label") == label)) for r in rules for label in (0, 1))).first()
    return list(zip(found[::2], found[1::2]))


def _centred(rows: DataFrame, rule: tuple[Condition, ...]) -> tuple[Condition, ...]:
    """``rule`` with each threshold halfway to the nearest row that it covers, for a margin on both sides."""
    near = rows.where(matches(rule)).agg(*((F.min if c.above else F.max)(_value(c.rate)) for c in rule)).first()
    return tuple(c if v is None else Condition(c.rate, (c.threshold + v) / 2, c.above) for c, v in zip(rule, near))


def _precision(bad: int, good: int) -> float:
    return (bad + 1) / (bad + good + 2)


def learn_rules(docs: DataFrame, labels: DataFrame, most: int = 20_000, cuts: int = 12, longest: int = 3, rules: int = 8, precision: float = 0.95) -> list[tuple[Condition, ...]]:
    """Rules that reject texts with ``labels.quality`` 0, by sequential covering.

    About ``most`` labelled documents that aren't held out serve, two thirds to grow rules and one
    third to prune and test them. A rule grows by the threshold that raises its information gain
    most, to ``longest`` conditions; then conditions go from its end while that doesn't lower its
    precision on the pruning rows. It joins the list if that is at least ``precision`` over three bad
    rows or more. Either way the rows it covers are set aside, and ``rules`` rules are tried at most. Candidates are quantiles of each statistic. Without labels of
    both classes there are no rules.
    """
    rows = stored(measured(labelled_sample(docs, labels, "quality", most)).drop("text"), "rule-sample")
    thresholds = _thresholds(rows, cuts)
    if not all(thresholds.values()):
        return []
    rows = stored(_binned(rows, thresholds).withColumn("part", F.expr("pmod(xxhash64(doc_id, 'rules'), 3)")), "rule-bins")
    learnt: list[tuple[Condition, ...]] = []
    tried_rules: list[tuple[Condition, ...]] = []
    while len(tried_rules) < rules:
        left = rows.where(rejected_by(tried_rules).isNull()) if tried_rules else rows
        grow, rule = left.where("part > 0"), ()
        all_of = {r["label"]: r["count"] for r in grow.groupBy("label").count().collect()}
        bad, good = all_of.get(0, 0), all_of.get(1, 0)
        while bad and good and len(rule) < longest:
            before = log2(_precision(bad, good))
            tried = _candidates(grow.where(matches(rule)) if rule else grow, thresholds)
            best, b, g = max(tried, key=lambda c: c[1] * (log2(_precision(*c[1:])) - before))
            if b * (log2(_precision(b, g)) - before) <= 0:
                break
            rule, bad, good = (*rule, best), b, g
        if not rule:
            break
        shorter = [rule[:n] for n in range(1, len(rule) + 1)]
        tested = [b / (b + g) if b >= 3 else 0.0 for b, g in _counts(left.where("part = 0"), shorter)]
        best = tested.index(max(tested))
        tried_rules.append(_centred(left, shorter[best]))
        if tested[best] >= precision:
            learnt.append(tried_rules[-1])
    return learnt
