"""Find pattern matches with their character offsets, in Spark expressions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters kept from the text before a match, as its context.
CONTEXT = 40
SPAN = "struct<kind:string,start:int,end:int,value:string,before:string>"


def find_spans(text: Column, kind: str, pattern: str, needs: str) -> Column:
    """All non-overlapping matches of a Java pattern, from the left, as an array of spans.

    Offsets count code points; the end is exclusive. The text between the
    matches gives the offsets, so the text isn't searched from its start for
    every match. ``needs`` is a simple pattern that every match contains; texts
    without it, usually most, aren't searched. A null text has no spans.
    """
    parts = F.zip_with(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        F.split(text, pattern, -1),
        lambda value, gap: F.struct(value.alias("value"), F.length(gap).alias("gap"), F.right(gap, F.lit(CONTEXT)).alias("before")),
    )
    none = F.array().cast(f"array<{SPAN}>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def add(state: Column, part: Column) -> Column:
        first = state.at + part.gap
        last = first + F.length(part.value)
        span = F.struct(
            F.lit(kind).alias("kind"), first.alias("start"), last.alias("end"), part.value.alias("value"), part.before.alias("before")
        )
        return F.when(part.value.isNull(), state).otherwise(
            F.struct(last.alias("at"), F.concat(state.spans, F.array(span)).alias("spans"))
        )

    return F.when(text.rlike(needs), F.aggregate(parts, start, add, lambda state: state.spans)).otherwise(none)


def digest_form(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined in the given order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")
