"""Quality rules for documents: ordered threshold rules, learnt from labelled ones.

Statistics of the texts and the rules are Spark expressions throughout.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of characters other than ASCII white space.
SPACES = r"[\x20\x09-\x0D]+"

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"

#: Labelled documents that rules are learnt from, at most.
SAMPLE = 20_000

#: Thresholds tried for each statistic.
THRESHOLDS = 24


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add statistics of each whole text; a null text counts as empty.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines with a
    word that equal an earlier line) and n_repeat_words (words within runs of three
    words that occur at least twice in the text).  They replace columns of these names.
    """
    docs = docs.drop("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    whole = F.coalesce(F.col(text), F.lit(""))
    # Array functions keep a text in its row, so that nothing is shuffled.
    found = docs.withColumn("_words", F.filter(F.split(whole, SPACES), lambda word: word != ""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    found = found.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_symbols": sum((F.octet_length(whole) - F.octet_length(F.replace(whole, F.lit(sign), F.lit(""))) for sign in SYMBOLS), F.lit(0)).cast("long"),
        "_lines": lines,
    })
    runs = F.expr(
        "transform(sequence(0, size(_words) - 3), i -> xxhash64(get(_words, i), get(_words, i + 1), get(_words, i + 2)))"
    )
    found = found.withColumn("_runs", F.when(F.col("n_words") >= 4, runs))
    # Only texts with a repeated run go on: each run becomes one integer with part of its
    # hash above and its place below; sorted, equal runs stand side by side.  What is found
    # by the lower part of the hash must be found by the upper part too.
    found = found.withColumn("_bits", F.ceil(F.log2(F.col("n_words") + 1)).cast("int"))
    lower = "transform(_runs, (run, i) -> shiftleft(run, _bits) | i)"
    upper = "transform(_places, place -> get(_runs, cast(place as int)) & -shiftleft(1L, _bits) | place)"
    for runs in (f"if(size(array_distinct(_runs)) < size(_runs), {lower}, null)", upper):
        found = found.withColumn("_sorted", F.expr(f"sort_array({runs})")).withColumn("_places", F.expr(
            "sort_array(transform(filter(_sorted, (run, i) -> shiftright(run, _bits) <=> shiftright(get(_sorted, i - 1), _bits)"
            " or shiftright(run, _bits) <=> shiftright(get(_sorted, i + 1), _bits)), run -> run & (shiftleft(1L, _bits) - 1)))"
        ))
    covered = F.expr(
        "aggregate(transform(_places, (place, i) -> least(3L, coalesce(get(_places, i + 1) - place, 3L))), 0L, (sum, n) -> sum + n)"
    )
    statistics = F.struct(
        "n_words",
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )
    # A generator, since Spark would compute the statistics anew for each mention
    # in a filter that it pushes below them.
    return found.select(*(docs[name] for name in docs.columns), F.inline(F.array(statistics)))


def fails_base(few_words: int = 50, repeated_percent: int = 50) -> Column:
    """Whether a text is too short, or repeats itself too much, whatever the learnt rules say."""
    return (F.col("n_words") < few_words) | (100 * F.col("n_repeat_words") > repeated_percent * F.col("n_words"))


#: What the rules look at, as shares of a text's own size where that makes sense.
MEASURES = {
    "words": "cast(n_words as double)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "dup_lines": "cast(n_dup_lines as double)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Condition:
    """A measure on one side of a threshold."""

    measure: str
    above: bool
    threshold: float

    def holds(self, row: dict[str, float]) -> bool:
        return (row[self.measure] > self.threshold) == self.above

    def column(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class Rule:
    """Texts for which all conditions hold are kept or rejected."""

    conditions: tuple[Condition, ...]
    keep: bool

    def holds(self, row: dict[str, float]) -> bool:
        return all(condition.holds(row) for condition in self.conditions)


def _precision(rows: list[dict], keep: bool) -> float:
    right = sum(row["good"] == keep for row in rows)
    return (right + 1) / (len(rows) + 2)


def _midway(values: list[float], at: int) -> float:
    """Halfway between a value and the next larger one, which leaves room on both sides."""
    following = bisect_right(values, values[at])
    return (values[at] + values[min(following, len(values) - 1)]) / 2


def learn_rules(rows: Iterable[dict[str, float]], least: int = 20, precision: float = 0.9, most: int = 12) -> list[Rule]:
    """Sequential covering: grow a rule, prune it, set aside what it covers, and go on.

    A row has the measures and good (whether its text is labelled as good).  Rules
    are grown on two thirds of the rows and pruned on the rest.  Each rejects
    texts; what no rule covers is kept.  A rule must cover ``least`` rows and be
    right for a share of ``precision`` of those it was not grown on.
    """
    rows = list(rows)
    growing, pruning = [r for i, r in enumerate(rows) if i % 3], rows[::3]
    rules: list[Rule] = []
    while len(rules) < most:
        covered, conditions = growing, []
        while len(conditions) < 3 and any(row["good"] for row in covered):
            best, best_gain = None, 0.0
            before = _precision(covered, False)
            for measure in MEASURES:
                values = sorted(row[measure] for row in covered)
                cuts = {_midway(values, len(values) * i // THRESHOLDS) for i in range(THRESHOLDS)}
                for condition in (Condition(measure, above, cut) for cut in sorted(cuts) for above in (True, False)):
                    inside = [row for row in covered if condition.holds(row)]
                    bad = sum(not row["good"] for row in inside)
                    gain = bad * (_precision(inside, False) - before)
                    if len(inside) >= least and gain > best_gain:
                        best, best_gain = condition, gain
            if best is None:
                break
            conditions.append(best)
            covered = [row for row in covered if best.holds(row)]
        if not conditions:
            break

        def worth(parts: list[Condition]) -> float:
            return _precision([row for row in pruning if all(part.holds(row) for part in parts)], False)

        while len(conditions) > 1 and worth(conditions[:-1]) >= worth(conditions):
            conditions.pop()
        rule = Rule(tuple(conditions), keep=False)
        if worth(conditions) < precision:
            break
        rules.append(rule)
        growing, pruning = ([row for row in part if not rule.holds(row)] for part in (growing, pruning))
        if not growing or not pruning:
            break
    return rules


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> list[Rule]:
    """Learn rules from at most ``sample`` labelled documents, the same ones each time.

    ``labels`` has doc_id and quality (0 or 1); rows with nulls are left out.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    # Texts that fail the base rules teach nothing about the others.
    measured = with_statistics(texts).where(~fails_base()).select(
        "doc_id", (F.col("quality") == 1).alias("good"), *(F.expr(sql).alias(name) for name, sql in MEASURES.items())
    )
    rows = sorted((row.asDict() for row in measured.collect()), key=lambda row: tuple(row.values()))
    return learn_rules(rows)


def verdict(rules: list[Rule]) -> Column:
    """The rules as one conditional expression over the statistics: whether a text is kept."""
    if not rules:
        return F.lit(True)
    chain = F
    for rule in rules:
        chain = chain.when(reduce(Column.__and__, (part.column() for part in rule.conditions)), F.lit(rule.keep))
    return chain.otherwise(F.lit(True))


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add the statistics, base_failed and kept to every row of ``docs``."""
    judged = with_statistics(docs).withColumn("base_failed", fails_base())
    return judged.withColumn("kept", ~F.col("base_failed") & verdict(rules))
