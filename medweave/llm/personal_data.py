"""Personal data by weak supervision, in DataFrame operations only.

Patterns propose spans. Three labelers vote on each: the strict pattern of its
kind, a gazetteer, and the words before it. No labeler is right all the time,
so expectation-maximisation estimates how reliable each one is and how likely
each span is personal. A naive Bayes classifier trained on these soft labels
then decides about every span that no strict pattern vouches for.

Only counts of vote and feature combinations reach the driver; there are at
most a few thousand of these, whatever the corpus.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from medweave.llm.files import saved
from medweave.llm.spans import find_spans

#: Strict patterns. Possessive repeats and the look-behinds change no match; they keep long runs linear.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Not inside a longer number: what comes before and after the wide number patterns.
_ALONE = r"(?=[(0-9])(?<!\+[0-9 ().-]{0,20})(?<![0-9][ .-]{0,2})", r"(?![ .-]?[0-9])"
#: Wider patterns, whose matches the classifier decides about.
WIDE = {
    "spelled_email": r"(?i)\b[a-z0-9._-]{2,40}\s?[\[(]at[\])]\s?[a-z0-9-]{2,40}(?:\s?[\[(]dot[\])]\s?[a-z]{2,10}){1,3}\b",
    "local_phone": r"\(?0?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}".join(_ALONE),
    "national_id": r"[0-9]{3}-[0-9]{2}-[0-9]{4}".join(_ALONE),
    "person": r"\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Señor|Señora)\.? \p{Lu}\p{Ll}{1,30}(?: \p{Lu}\p{Ll}{1,30})?(?![\w@])",
}
#: Words before a span that speak for personal data, and words that speak against it.
PERSONAL_CONTEXT = r"(?i)\b(?:e-?mail|mail|contact|call|phone|tel|telephone|mobile|fax|name|dear|signed|card|visa|account|ssn|id|address|from|write to)\b\W*(?:\w+\W+){0,2}$"
TECHNICAL_CONTEXT = r"(?i)(?:\b(?:version|release|build|isbn|issn|invoice|order|part|model|serial|doi|page|pp|vol|section|street|university)\b\W*(?:\w+\W+){0,1}|[#$€£])$"
#: Common given names, for the person gazetteer.
GIVEN_NAMES = (
    "Anna Maria John James Robert Michael William David Richard Joseph Thomas Mary Patricia Jennifer Linda Elizabeth "
    "Barbara Susan Jessica Sarah Karen Peter Paul Hans Klaus Jean Pierre Marie Luis Carlos Juan José Ana Carmen"
).split()
#: What a text must contain for a kind to occur in it.
NEEDS = {
    "email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]{2}|[0-9][ -][0-9]", "phone": r"\+[0-9]",
    "spelled_email": r"(?i)[\[(]at[\])]", "local_phone": "[0-9]{4}", "national_id": "-[0-9]{2}-",
    "person": r"[MDPHFS](?:rs?|s|rof|err|rau|me|eñora?)\.? \p{Lu}",
}
LABELERS = ("pattern", "gazetteer", "context")
FEATURES = ("kind", "length", "cue", "separators")
EM_STEPS = 30


def _octet(part: Column) -> Column:
    return part.rlike(r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")


def _valid(span: Column) -> Column:
    """The number checks that a strict pattern can't state."""
    digits = F.regexp_replace(span.value, "[^0-9]", "")
    return (
        F.when(span.kind == "ip", F.forall(F.split(span.value, r"\."), _octet))
        .when(span.kind == "card", F.length(digits).between(13, 19) & F.call_function("luhn_check", digits))
        .when(span.kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def _gazetteer_vote(span: Column) -> Column:
    """1, -1 or 0 (no opinion) from lists of names, networks and number ranges."""
    first_name = F.regexp_extract(span.value, r"^\S+ (\S+)", 1)
    return (
        F.when(span.kind == "person", F.when(first_name.isin(*GIVEN_NAMES), 1).otherwise(0))
        .when(span.kind == "ip", F.when(span.value.rlike(r"^(?:0|10|127|192\.168|255)\."), -1).otherwise(1))
        .when(span.kind == "card", F.when(span.value.rlike("^[3-6]"), 1).otherwise(-1))
        .when(span.kind == "national_id", F.when(span.value.rlike("^(?:000|666|9)|-00-|-0000$"), -1).otherwise(1))
        .when(span.kind == "local_phone", F.when(span.value.rlike(r"^\(?0?[01]"), -1).otherwise(0))
        .otherwise(0)
    )


def _context_vote(span: Column) -> Column:
    return F.when(span.before.rlike(TECHNICAL_CONTEXT), -1).when(span.before.rlike(PERSONAL_CONTEXT), 1).otherwise(0)


def _judged(span: Column, strict: bool) -> Column:
    """A span with its votes and the classifier's features."""
    return F.struct(
        span.kind.alias("kind"),
        span.start.alias("start"),
        span.end.alias("end"),
        F.lit(strict).alias("strict"),
        F.lit(int(strict)).alias("pattern"),
        _gazetteer_vote(span).alias("gazetteer"),
        _context_vote(span).alias("context"),
        F.least(F.floor(F.length(span.value) / 8), F.lit(5)).cast("string").alias("length"),
        _context_vote(span).cast("string").alias("cue"),
        F.least(F.length(F.regexp_replace(span.value, r"[\p{L}0-9]", "")), F.lit(4)).cast("string").alias("separators"),
    )


def proposed_spans(text: Column) -> Column:
    """Valid strict matches, by kind and then by start, and then the wide matches."""
    strict = F.concat(*(F.filter(find_spans(text, kind, pattern, NEEDS[kind]), _valid) for kind, pattern in STRICT.items()))
    wide = F.concat(*(find_spans(text, kind, pattern, NEEDS[kind]) for kind, pattern in WIDE.items()))
    return F.concat(
        F.transform(strict, lambda s: _judged(s, True)),
        F.transform(wide, lambda s: _judged(s, False)),
    )


def estimate_reliability(patterns: list[Row]) -> list[float]:
    """Probability that each counted combination is personal, by expectation-maximisation.

    Each kind has a prior and each labeler an accuracy; votes are independent
    given the truth, and 0 is no vote. Accuracies start above a half, which
    tells the two classes apart.
    """
    accuracy = dict.fromkeys(LABELERS, 0.8)
    prior: dict[str, float] = defaultdict(lambda: 0.5)
    belief: list[float] = []
    for _ in range(EM_STEPS):
        belief = []
        for row in patterns:
            odds = math.log(prior[row.kind] / (1 - prior[row.kind]))
            odds += sum(row[j] * math.log(accuracy[j] / (1 - accuracy[j])) for j in LABELERS)
            belief.append(1 / (1 + math.exp(-odds)))
        for j in LABELERS:
            voted = [(row["n"], p if row[j] > 0 else 1 - p) for row, p in zip(patterns, belief) if row[j]]
            right = sum(n * p for n, p in voted) + 4
            accuracy[j] = min(0.99, max(0.55, right / (sum(n for n, _ in voted) + 5)))
        by_kind: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for row, p in zip(patterns, belief):
            by_kind[row.kind].append((row["n"], p))
        for kind, seen in by_kind.items():
            prior[kind] = (sum(n * p for n, p in seen) + 1) / (sum(n for n, _ in seen) + 2)
    return belief


def train_classifier(patterns: list[Row], belief: list[float]) -> tuple[float, dict[str, dict[str, float]]]:
    """Naive Bayes on soft labels: a bias and a log-odds weight for each value of each feature."""
    yes = sum(row["n"] * p for row, p in zip(patterns, belief)) + 1
    no = sum(row["n"] * (1 - p) for row, p in zip(patterns, belief)) + 1
    weights: dict[str, dict[str, float]] = {}
    for feature in FEATURES:
        counts: dict[str, list[float]] = defaultdict(lambda: [1.0, 1.0])
        for row, p in zip(patterns, belief):
            counts[row[feature]][0] += row["n"] * p
            counts[row[feature]][1] += row["n"] * (1 - p)
        weights[feature] = {value: math.log(a / yes) - math.log(b / no) for value, (a, b) in counts.items()}
    return math.log(yes / no), weights


def with_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add an array column ``personal`` of spans (kind, start, end, strict) to every document.

    Strict spans always stay; others stay if the classifier finds them more
    likely personal than not. Offsets count code points. A null or empty text
    has no spans, and an existing ``personal`` column is replaced. The text
    column isn't returned.
    """
    kept = [c for c in docs.columns if c not in (text, "personal")]
    found = saved(docs.select(*kept, proposed_spans(F.coalesce(F.col(text), F.lit(""))).alias("personal")), "personal")
    keys = list(dict.fromkeys([*FEATURES, *LABELERS]))
    patterns = found.select(F.explode("personal").alias("s")).groupBy(*(F.col("s")[k].alias(k) for k in keys)).agg(
        F.count("*").alias("n")
    ).collect()
    bias, weights = train_classifier(patterns, estimate_reliability(patterns))

    def likely(span: Column) -> Column:
        score = F.lit(bias)
        for feature, values in weights.items():
            table = [F.lit(part) for pair in values.items() for part in pair]
            score = score + F.coalesce(F.create_map(*table)[span[feature]], F.lit(0.0))
        return score > 0

    spans = F.filter("personal", (lambda s: s.strict | likely(s)) if patterns else (lambda s: s.strict))
    return found.withColumn(
        "personal",
        F.transform(spans, lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"), s.strict.alias("strict"))),
    )
