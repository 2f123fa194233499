"""Finds credentials in texts by format, and by how random their characters look.

Formats catch named secrets and known key shapes. For other long tokens, two
Markov models of neighbouring characters are compared: one learnt from the
secrets that the formats found, one from ordinary words and identifiers. Tokens
far likelier under the first are reported too. Everything runs as column
expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.llm.expressions import find_spans, let, of_kind, overlaps_none

_ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)"""
_ACCESS_KEY = r"AKIA[A-Z0-9]{16,}+"
_HEX_KEY = r"(?<![0-9a-f])[0-9a-f]{24,}+"
#: Tokens that the models judge: long, with a letter. Keys may hold no digit.
_TOKEN = r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{16,}+"

#: Characters that the models tell apart; all others count as one more.
_ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
_GROUPS = len(_ALPHABET) + 1
#: Least mean log-likelihood ratio of a token's character pairs, in nats.
MIN_RATIO = 1.0


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratio, random against ordinary, of each pair of characters."""

    ratios: tuple[float, ...]


def _format_spans(text: Column) -> dict[str, Column]:
    named = find_spans(text, _ASSIGNED)
    return {
        "assign": F.filter(named, lambda s: F.length(F.regexp_extract(s["match"], _ASSIGNED, 2)) >= 6),
        "access": find_spans(text, _ACCESS_KEY),
        "hex": find_spans(text, _HEX_KEY),
    }


def _pairs(token: Column) -> Column:
    """Numbers of the neighbouring pairs of characters in ``token``."""

    def pairs(groups: Column) -> Column:
        following = F.slice(groups, F.lit(2), F.greatest(F.size(groups) - 1, F.lit(0)))
        return F.zip_with(F.slice(groups, F.lit(1), F.size(following)), following, lambda a, b: a * _GROUPS + b)

    return let(F.transform(F.split(token, ""), lambda c: F.position(c, F.lit(_ALPHABET))), pairs)


def train(documents: DataFrame) -> SecretModel:
    """Learn both character models from all ``documents`` (doc_id, text).

    Values that the formats find are the labelled secrets, other words of eight
    letters or more the ordinary strings, as they stand, joined as in names
    of classes (WordWord) and in capitals as in names of constants. Pairs with a sign
    count for neither, since paths and names hold signs as keys do. Counts start at one half, so with
    nothing to learn from every ratio is zero and no token is reported.
    """
    any_format = "|".join((_ASSIGNED, _ACCESS_KEY, _HEX_KEY))
    secret = documents.where(F.col("text").rlike(any_format))
    spans = F.flatten(F.array(*_format_spans(F.col("text")).values()))
    secret = secret.select(F.explode(F.transform(spans, lambda s: F.regexp_extract(s["match"], r"([A-Za-z0-9+/_=.-]+)$", 1))).alias("token"), F.lit(1).alias("kind"), F.lit(1).alias("times"))
    words = F.regexp_extract_all("text", F.lit(r"(?<![A-Za-z0-9])[A-Za-z_]{8,}+(?![0-9])"), F.lit(0))
    # Words repeat: each is taken apart once.
    ordinary = documents.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("times"))
    forms = F.array("word", F.repeat(F.initcap("word"), 2), F.upper("word"))
    ordinary = ordinary.select(F.explode(forms).alias("token"), F.lit(0).alias("kind"), "times")
    counted = secret.union(ordinary).select("kind", "times", F.explode(_pairs(F.col("token"))).alias("pair"))
    counts = [[0.5] * _GROUPS**2 for _ in range(2)]
    for kind, pair, number in counted.groupBy("kind", "pair").agg(F.sum("times")).collect():  # _GROUPS ** 2 rows of a kind at most
        counts[kind][pair] += number
    logs = []
    for table in counts:
        after = [sum(table[g * _GROUPS : (g + 1) * _GROUPS]) for g in range(_GROUPS)]
        logs.append([math.log(x / after[k // _GROUPS]) for k, x in enumerate(table)])
    signs = lambda k: k < _GROUPS or k % _GROUPS == 0
    return SecretModel(tuple(0.0 if signs(k) else a - b for k, (a, b) in enumerate(zip(logs[1], logs[0]))))


def with_secret_spans(documents: DataFrame, model: SecretModel) -> DataFrame:
    """Add ``format_spans`` and ``random_spans``: arrays of (start, rank, kind, end), by start.

    Places count code points, ``end`` is exclusive. Kinds are assign, access and hex
    for formats, and random for tokens that only the character models find. Null
    and empty texts have empty arrays; columns of these names are replaced.
    """
    text = F.col("text")
    ratios = F.split(F.lit(",".join(f"{x:.4f}" for x in model.ratios)), ",").cast("array<double>")

    def looks_random(span: Column) -> Column:
        ratio = F.aggregate(_pairs(span["match"]), F.lit(0.0), lambda total, pair: total + F.get(ratios, pair))
        return ratio >= MIN_RATIO * (F.length(span["match"]) - 1)

    by_format = [of_kind(spans, k, kind) for k, (kind, spans) in enumerate(_format_spans(text).items())]
    found = documents.withColumn("format_spans", F.array_sort(F.concat(*by_format)))
    tokens = F.filter(find_spans(text, _TOKEN), looks_random)
    added = F.filter(of_kind(tokens, 3, "random"), lambda s: overlaps_none(s, F.col("format_spans")))
    return found.withColumn("random_spans", added)


def with_secrets_masked(documents: DataFrame, model: SecretModel, mask: str = "[SECRET]") -> DataFrame:
    """Put ``mask`` in place of every span found in ``text``; other columns stay as they are."""
    found = with_secret_spans(documents.select(F.struct("*").alias("row"), "text"), model)

    def rebuild(spans: Column) -> Column:
        def add(state: Column, span: Column) -> Column:
            # A span inside the one before adds nothing.
            new = span["start"] >= state["end"]
            between = F.substring(F.col("text"), state["end"] + 1, span["start"] - state["end"])
            out = F.when(new, F.concat(state["out"], between, F.lit(mask))).otherwise(state["out"])
            return F.struct(out.alias("out"), F.greatest(state["end"], span["end"]).alias("end"))

        start = F.struct(F.lit("").alias("out"), F.lit(0).alias("end"))
        rest = lambda state: F.concat(state["out"], F.substring(F.col("text"), state["end"] + 1, F.length("text")))
        return F.aggregate(spans, start, add, rest)

    spans = F.array_sort(F.concat("format_spans", "random_spans"))
    text = F.when(F.size(spans) > 0, let(spans, rebuild)).otherwise(F.col("text"))
    found = found.select("row", text.alias("masked"))
    return found.select(
        *(F.col("masked").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns)
    )
