"""Rules that reject poor texts, with cutoffs that provably spare good ones.

Each rule compares one measure of a text with a cutoff. Texts labelled good show
how many of them a cutoff would reject. A cutoff may be used in a language only if
the exact binomial (Clopper-Pearson) upper bound on that share stays below
``MAX_REJECTED``. Languages with few labels, and texts of unknown language, are pooled
and share rules. The bound's confidence is divided among measures and languages
(Bonferroni); a measure's cutoffs are tried from loose to strict until one is not
safe, which needs no further division. So all chosen cutoffs hold together.
Everything runs as column expressions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.llm.expressions import let

WINDOW_WORDS = 8
#: Good texts of a language that one rule may reject, at most.
MAX_REJECTED = 0.01
#: Chance that any of the chosen cutoffs breaks that promise.
RISK = 0.05
#: Cutoffs tried for each measure; a text above the cutoff is rejected.
CUTOFFS = {
    "symbol_share": (0.02, 0.05, 0.1, 0.2, 0.3),
    "mark_share": (0.02, 0.05, 0.1, 0.2, 0.3),
    "capital_share": (0.1, 0.2, 0.3, 0.5, 0.7),
    "repeat_share": (0.02, 0.05, 0.1, 0.2, 0.3),
    "duplicate_line_share": (0.05, 0.1, 0.2, 0.3, 0.5),
    "word_length": (6.0, 7.0, 8.0, 10.0, 12.0),
}
_SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\x0b\f\r"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _repeated_words(windows: Column) -> Column:
    """Words inside windows that occur twice or more, from the windows' keys in order."""

    def twice(ordered: Column) -> Column:
        def same(x: Column, k: Column) -> Column:
            before, after = F.get(ordered, k - 1)["key"], F.get(ordered, k + 1)["key"]
            return before.eqNullSafe(x["key"]) | after.eqNullSafe(x["key"])

        return F.filter(ordered, same)

    keyed = F.transform(windows, lambda key, place: F.struct(key.alias("key"), place.alias("place")))
    places = F.array_sort(F.transform(let(F.array_sort(keyed), twice), lambda x: x["place"]))

    def cover(state: Column, place: Column) -> Column:
        new = place + WINDOW_WORDS - F.greatest(place, state["end"])
        return F.struct((state["words"] + new).alias("words"), (place + WINDOW_WORDS).alias("end"))

    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(places, start, cover, lambda state: state["words"])


def _word_counts(words: Column) -> Column:
    """Number of words, and of those in repeated windows."""
    last = F.size(words) - WINDOW_WORDS + 1
    keys = F.when(last > 0, F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda k: F.xxhash64(F.slice(words, k, WINDOW_WORDS))))
    # Most texts repeat no window; only the others are looked at closely.
    repeated = let(keys, lambda x: F.when(F.size(F.array_distinct(x)) < F.size(x), _repeated_words(x)))
    return F.struct(F.size(words).alias("n_words"), F.coalesce(repeated, F.lit(0)).alias("n_repeat_words"))


def with_measures(documents: DataFrame) -> DataFrame:
    """Add what the rules look at to ``documents`` (with text); null counts as the empty text.

    Counts: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words. Shares:
    those of ``CUTOFFS``. Columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    without = lambda characters: F.length(F.translate(text, characters, ""))
    size = F.length(text)
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    duplicates = let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct")))
    counted = documents.withColumns(
        {
            "_words": let(words, _word_counts),
            "_lines": duplicates,
            "word_chars": without(_SPACES).cast("long"),
            "n_symbols": (size - without(_SYMBOLS)).cast("long"),
            "mark_share": size - without("!?;"),
            "capital_share": size - without(_CAPITALS),
        }
    )
    counted = counted.withColumns(
        {
            "n_words": F.col("_words.n_words").cast("long"),
            "n_repeat_words": F.col("_words.n_repeat_words").cast("long"),
            "n_dup_lines": (F.col("_lines.all") - F.col("_lines.distinct")).cast("long"),
            "duplicate_line_share": 1 - F.col("_lines.distinct") / F.greatest("_lines.all", F.lit(1)),
        }
    )
    chars, number = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    return counted.withColumns(
        {
            "symbol_share": F.col("n_symbols") / chars,
            "mark_share": F.col("mark_share") / chars,
            "capital_share": F.col("capital_share") / chars,
            "repeat_share": F.col("n_repeat_words") / number,
            "word_length": F.col("word_chars") / number,
        }
    ).drop("_words", "_lines")


def upper_bound(rejected: int, total: int, risk: float) -> float:
    """Largest rejection rate under which ``rejected`` or fewer of ``total`` still has the chance ``risk``."""
    if rejected >= total:
        return 1.0

    def chance(rate: float) -> float:
        logs = [
            math.lgamma(total + 1) - math.lgamma(k + 1) - math.lgamma(total - k + 1)
            + k * math.log(rate) + (total - k) * math.log1p(-rate)
            for k in range(rejected + 1)
        ]
        return math.fsum(math.exp(x) for x in logs)

    low, high = rejected / total, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if chance(middle) > risk else (low, middle)
    return high


def choose_cutoffs(measured: DataFrame, labels: DataFrame) -> dict[str | None, dict[str, float]]:
    """For each language, the lowest safe cutoff of each measure that has one.

    ``measured`` has doc_id, lang and the measures; ``labels`` has doc_id and quality,
    1 for good texts. A language has cutoffs of its own if it has enough good labels
    for a cutoff that rejects none of them to be safe. All others are pooled under None:
    there the promise holds for the pool as a whole, not for each language in it.
    """
    tried = [(name, cutoff) for name, cutoffs in CUTOFFS.items() for cutoff in cutoffs]
    good = measured.join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id").rollup("lang")
    rejected = [F.count_if(F.col(name) > cutoff).alias(f"r{k}") for k, (name, cutoff) in enumerate(tried)]
    # A language needs many labels for any cutoff to be safe, which bounds the rows.
    counted = good.agg(F.grouping("lang").alias("all"), F.count("*").alias("total"), *rejected)
    rows = counted.where(f"all = 1 or lang is not null and total >= {1 / MAX_REJECTED}").collect()
    if not rows:
        return {}
    numbers = ["total", *(f"r{k}" for k in range(len(tried)))]
    pool = {x: sum(row[x] for row in rows if row["all"]) for x in numbers}
    own = sorted((row for row in rows if not row["all"]), key=lambda row: (-row["total"], row["lang"]))
    risk = lambda: RISK / (len(CUTOFFS) * (len(own) + 1))
    while own and upper_bound(0, own[-1]["total"], risk()) > MAX_REJECTED:
        own.pop()
    groups = {row["lang"]: {x: row[x] for x in numbers} for row in own}
    groups[None] = {x: pool[x] - sum(row[x] for row in own) for x in numbers}
    chosen: dict[str | None, dict[str, float]] = {lang: {} for lang in groups}
    for lang, group in groups.items():
        stopped = set()
        for k, (name, cutoff) in reversed(list(enumerate(tried))):
            count = group[f"r{k}"]
            safe = count <= MAX_REJECTED * group["total"] and upper_bound(count, group["total"], risk()) <= MAX_REJECTED
            if not safe:
                stopped.add(name)
            elif name not in stopped:
                chosen[lang][name] = cutoff
    return chosen


def passes(cutoffs: dict[str | None, dict[str, float]]) -> Column:
    """True for texts that no rule of their language rejects; those under None are for all other languages."""
    own = F.coalesce(F.col("lang").isin([lang for lang in cutoffs if lang is not None]), F.lit(False))
    broken = [
        (~own if lang is None else F.col("lang") == lang)
        & reduce(Column.__or__, [F.col(name) > cutoff for name, cutoff in rules.items()], F.lit(False))
        for lang, rules in cutoffs.items()
    ]
    return ~F.coalesce(reduce(Column.__or__, broken, F.lit(False)), F.lit(False))
