"""Finds personal data: strict formats first, then candidates judged by boosted trees.

Strict formats with their own checks find e-mail and IP addresses, payment cards
and phone numbers. Looser patterns propose more spans, which may overlap. Boosted
trees score them by their format and the words before them. They learn from
confirmed spans rewritten in looser forms, and from candidates that fail a check,
such as a card's check digit. All documents take part; examples that look the same
are counted and weigh as many. The score from which on a candidate is
taken is set on candidates the trees have not seen. The trees are applied as
column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.llm.expressions import find_spans, let, of_kind, overlaps_none

KINDS = ("email", "ip", "card", "phone")
_STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Looser forms of the same kinds.
_CANDIDATE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:@|[(\[]at[)\]])\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]++)*+",
    "ip": r"(?<![0-9])[0-9]{1,3}+(?:[.:\[\]]{1,3}[0-9]{1,3}+){3}",
    "card": r"(?<![0-9])[0-9](?:[\x20.-]{0,2}[0-9]){12,18}(?![0-9])",
    "phone": r"(?<![0-9])[+(]?[0-9](?:[\x20().-]{0,3}[0-9]){6,14}(?![0-9])",
}
_CUES = r"(?i)(mail|phone|tel|call|fax|mobile|contact|card|visa|pay|host|server|address|ip)[^A-Za-z0-9]{0,3}$"

#: Share of taken candidates that must be right.
MIN_PRECISION = 0.98
#: Candidates above a score on which a threshold may rest.
MIN_SUPPORT = 50


@dataclass(frozen=True)
class Node:
    """A leaf with a value, or a question about one feature with two answers."""

    value: float
    feature: int = -1
    low: Node | None = None
    high: Node | None = None


@dataclass(frozen=True)
class PersonalDataModel:
    trees: tuple[tuple[float, Node], ...]
    threshold: float


def _luhn(number: Column) -> Column:
    digits = F.split(F.reverse(number), "")

    def weigh(total: Column, place: Column) -> Column:
        digit = F.get(digits, place).cast("int") * (1 + place % 2)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(number) - 1), F.lit(0), weigh) % 10 == 0


def _strict_spans(text: Column) -> list[Column]:
    """Confirmed spans of each of ``KINDS``."""

    def digits(span: Column) -> Column:
        return F.regexp_replace(span["match"], "[^0-9]", "")

    checks = {
        "email": lambda s: F.lit(True),
        "ip": lambda s: s["match"].rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$"),
        "card": lambda s: F.when(F.length(digits(s)).between(16, 19), _luhn(digits(s))).otherwise(False),
        "phone": lambda s: F.length(digits(s)).between(8, 15),
    }
    return [F.filter(find_spans(text, _STRICT[kind]), checks[kind]) for kind in KINDS]


def _before(text: Column, span: Column) -> Column:
    return F.substring(text, F.greatest(span["start"] - 15, F.lit(1)), F.least(span["start"], F.lit(16)))


def _is_sound(text: Column, span: Column, kind: int) -> Column:
    """Whether a candidate passes what can be checked of its kind in any form."""
    match = span["match"]
    digits = F.regexp_replace(match, "[^0-9]", "")
    if KINDS[kind] == "email":
        return match.rlike(r"(@|[(\[]at[)\]]).*(\.|[(\[]dot[)\]])")
    if KINDS[kind] == "ip":
        return match.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])([^0-9]+|$)){4}$")
    if KINDS[kind] == "card":
        return _luhn(digits)
    # Digits inside a word or a longer number are no phone number.
    inside = _before(text, span).rlike("[A-Za-z]$") | F.substring(text, span["end"] + 1, F.lit(4)).rlike(r"^([A-Za-z]|[\x20().-]{0,3}[0-9])")
    return F.length(digits).between(8, 15) & ~inside


def _loose_forms(match: Column, kind: int) -> Column:
    """Looser ways to write a confirmed span."""
    if KINDS[kind] == "email":
        name, host = F.substring_index(match, "@", 1), F.substring_index(match, "@", -1)
        spelt = F.concat(name, F.lit(" [at] "), F.replace(host, F.lit("."), F.lit(" [dot] ")))
        return F.array(spelt, F.concat(name, F.lit("(at)"), host))
    if KINDS[kind] == "ip":
        return F.array(F.replace(match, F.lit("."), F.lit("[.]")))
    if KINDS[kind] == "card":
        fours = F.regexp_replace(F.regexp_replace(match, "[^0-9]", ""), "([0-9]{4})(?=[0-9])", "$1.")
        return F.array(fours, F.replace(fours, F.lit("."), F.lit("  ")))
    bare = F.regexp_replace(match, r"^\+", "")
    return F.array(bare, F.regexp_replace(bare, r"[\x20().-]+", "."))


def _features(text: Column, span: Column, kind: int) -> Column:
    match, before = span["match"], _before(text, span)
    counts = [F.length(F.regexp_replace(match, other, "")) for other in ("[^0-9]", "[^A-Za-z]", r"[^\x20().-]", "[^@+]")]
    cue = before.rlike(_CUES).cast("int")
    return F.transform(F.array(F.lit(kind), F.length(match), *counts, cue), lambda x: x.cast("double"))


def _candidates(text: Column, kind: int) -> Column:
    return F.transform(
        find_spans(text, _CANDIDATE[KINDS[kind]]),
        lambda s: F.struct(
            s["start"].alias("start"),
            s["end"].alias("end"),
            _is_sound(text, s, kind).alias("sound"),
            _features(text, s, kind).alias("features"),
        ),
    )


def _examples(text: Column, confirmed: Column, kind: int) -> Column:
    """Labelled features: 1 for ``confirmed`` spans in looser forms, 0 for unsound candidates."""

    def labelled(candidates: Column, label: float) -> Column:
        return F.transform(candidates, lambda c: F.struct(F.lit(label).alias("label"), c["features"].alias("features")))

    def rewritten(span: Column) -> Column:
        def found(form: Column) -> Column:
            whole = lambda x: F.filter(_candidates(x, kind), lambda c: c["sound"] & (c["start"] == F.length(_before(text, span))))
            return let(F.concat(_before(text, span), form), whole)

        return F.flatten(F.transform(_loose_forms(span["match"], kind), found))

    unsound = F.filter(_candidates(text, kind), lambda c: ~c["sound"] & overlaps_none(c, F.col("strict")))
    return F.concat(labelled(F.flatten(F.transform(confirmed, rewritten)), 1.0), labelled(unsound, 0.0))


def _node(java_node) -> Node:
    if java_node.subtreeDepth() == 0:
        return Node(java_node.prediction())
    split = java_node.split()
    low, high = _node(java_node.leftChild()), _node(java_node.rightChild())
    return Node(split.threshold(), split.featureIndex(), low, high)


def _answer(node: Node, features: Column) -> Column:
    if node.low is None:
        return F.lit(node.value)
    return F.when(F.get(features, F.lit(node.feature)) <= node.value, _answer(node.low, features)).otherwise(
        _answer(node.high, features)
    )


def _score(trees: tuple[tuple[float, Node], ...], features: Column) -> Column:
    return let(features, lambda x: sum((weight * _answer(node, x) for weight, node in trees), F.lit(0.0)))


def train(documents: DataFrame) -> PersonalDataModel:
    """Train trees and threshold on all candidates in ``documents`` (doc_id, text).

    Without both confirmed spans and candidates that fail a check, or if no threshold
    is precise enough, no candidate is ever taken.
    """
    text = F.col("text")
    any_candidate = "|".join(_CANDIDATE.values())
    rows = documents.select("doc_id", "text").where(text.rlike(any_candidate))
    confirmed = _strict_spans(text)
    rows = rows.withColumn("strict", F.flatten(F.array(*confirmed)))
    proposed = rows.select(
        F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.lit(False)).alias("held_out"),
        F.explode(F.flatten(F.array(*(_examples(text, spans, k) for k, spans in enumerate(confirmed))))).alias("example"),
    )
    columns = [F.get("example.features", F.lit(k)).alias(f"f{k}") for k in range(7)]
    counted = proposed.groupBy("held_out", "example").agg(F.count("*").cast("double").alias("weight"))
    # In a fixed order, the same documents give the same trees.
    counted = counted.sortWithinPartitions("held_out", "example")
    labelled = counted.select("held_out", "weight", "example.label", "example.features", *columns).persist()
    try:
        fitted = labelled.where("not held_out")
        if fitted.select("label").distinct().count() < 2:
            return PersonalDataModel((), float("inf"))
        assembled = VectorAssembler(inputCols=[f"f{k}" for k in range(7)], outputCol="vector").transform(fitted)
        booster = GBTClassifier(featuresCol="vector", labelCol="label", weightCol="weight", maxIter=10, maxDepth=3, seed=1)
        model = booster.fit(assembled)
        trees = tuple((w, _node(t._call_java("rootNode"))) for w, t in zip(model.treeWeights, model.trees))
        scored = labelled.where("held_out").select("label", "weight", F.round(_score(trees, F.col("features")), 6).alias("score"))
        table = scored.groupBy("score").agg(F.sum(F.col("label") * F.col("weight")), F.sum("weight")).orderBy(F.desc("score")).collect()
    finally:
        labelled.unpersist()
    threshold, good, total = float("inf"), 0.0, 0
    for score, label, number in table:
        good, total = good + label, total + number
        if total >= MIN_SUPPORT and good >= MIN_PRECISION * total:
            threshold = score
    return PersonalDataModel(trees, threshold)


def _with_likely(text: Column, model: PersonalDataModel, kind: int, known: Column) -> Column:
    """``known`` and the likely candidates of one kind that touch no other span."""

    def likely(span: Column) -> Column:
        free = span["sound"] & overlaps_none(span, F.col("strict_spans")) & overlaps_none(span, known)
        return free & (F.round(_score(model.trees, span["features"]), 6) >= model.threshold)

    return F.concat(known, of_kind(F.filter(_candidates(text, kind), likely), kind, KINDS[kind]))


def with_personal_data(documents: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Add ``strict_spans`` and ``scored_spans``: arrays of (start, rank, kind, end).

    ``rank`` is the kind's place in ``KINDS``; places count code points and ``end``
    is exclusive. Scored spans touch no strict one and not each other. Null and empty
    texts have empty arrays; columns of these names are replaced.
    """
    text = F.col("text")
    strict = [of_kind(spans, k, KINDS[k]) for k, spans in enumerate(_strict_spans(text))]
    found = documents.withColumn("strict_spans", F.concat(*strict))
    taken = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    if model.trees and model.threshold != float("inf"):
        for k in range(len(KINDS)):
            taken = let(taken, partial(_with_likely, text, model, k))
    return found.withColumn("scored_spans", taken)
