"""Column expressions that look for patterns in a text and give their places."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Stands around matches while places are counted; in texts it is read as another control character.
_MARK = "\x01"
#: Pieces of text gone through at once; even, as every second one is a match.
_STRETCH = 128


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def find_spans(text: Column, pattern: str) -> Column:
    """Matches of ``pattern``, leftmost and not overlapping, as an array of (start, end, match).

    Places count code points from 0; ``end`` is exclusive. Null text has no matches.
    """
    marked = F.regexp_replace(F.translate(text, _MARK, "\x02"), pattern, f"{_MARK}$0{_MARK}")
    empty = F.array().cast("array<struct<start:int,end:int,match:string>>")

    def add(state: Column, piece: Column) -> Column:
        end = state["end"] + F.length(piece)
        span = F.struct(state["end"].alias("start"), end.alias("end"), piece.alias("match"))
        found = F.when(state["inside"], F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("end"), (~state["inside"]).alias("inside"), found.alias("found"))

    # Adding to an array copies it. Spans are gathered in short arrays, and these in one.
    def add_stretch(pieces: Column) -> Callable[[Column, Column], Column]:
        def walk(state: Column, first: Column) -> Column:
            begin = F.struct(state["end"].alias("end"), F.lit(False).alias("inside"), empty.alias("found"))
            some = F.aggregate(F.slice(pieces, first, _STRETCH), begin, add)
            return let(some, lambda x: F.struct(x["end"].alias("end"), F.concat(state["found"], F.array(x["found"])).alias("found")))

        return walk

    def gather(pieces: Column) -> Column:
        start = F.struct(F.lit(0).alias("end"), F.array().cast("array<array<struct<start:int,end:int,match:string>>>").alias("found"))
        stretches = F.sequence(F.lit(1), F.size(pieces), F.lit(_STRETCH))
        return F.aggregate(stretches, start, add_stretch(pieces), lambda state: F.flatten(state["found"]))

    spans = let(F.split(marked, _MARK), gather)
    return F.coalesce(F.when(text.rlike(pattern), spans), empty)


def of_kind(spans: Column, rank: int, kind: str) -> Column:
    """Spans as (start, rank, kind, end), which sort by start, then by the kind's rank."""
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end")
        ),
    )


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def overlaps_none(span: Column, others: Column) -> Column:
    """True if ``span`` shares no character with any of ``others``."""
    return ~F.exists(others, lambda o: (span["start"] < o["end"]) & (o["start"] < span["end"]))
