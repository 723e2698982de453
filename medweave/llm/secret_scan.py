"""Find secrets, and tell live-looking credentials from copied examples.

A real credential belongs to one owner. One that many owners hold came from a
tutorial, a template or a test fixture. So the hashes of all candidates are
counted over the whole corpus by distinct repositories and owners.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medweave.llm.files import saved
from medweave.llm.spans import find_spans

#: Strict kinds: pattern, and what a text must contain for it. Possessive repeats keep long runs linear.
STRICT = {
    "assign": (
        r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*+[:=]\x20*+[\"']?[A-Za-z0-9+/_.=-]++",
        "[:=]",
    ),
    "access": (r"AKIA[A-Z0-9]{16,}+", "AKIA"),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}+", "[0-9a-f]{24}"),
}
#: Wider kinds, reported only where they look live: well-known prefixes, signed tokens and private keys.
WIDE = {
    "prefixed": (r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{35})", "gh[pousr]_|xox|sk_live_|AIza"),
    "signed": (r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", r"\.eyJ"),
    "private_key": (r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]{32,}", "PRIVATE KEY"),
}
#: A value that this many owners hold is an example.
EXAMPLE_OWNERS = 3


def secret_value(span: Column) -> Column:
    """The secret itself: of an assignment, what stands on the right."""
    right = F.regexp_extract(span.value, r"^[A-Za-z_]+[\"']?\x20*[:=]\x20*[\"']?(.*)$", 1)
    return F.when(span.kind == "assign", right).otherwise(span.value)


def _valid(span: Column) -> Column:
    return (span.kind != "assign") | (F.length(secret_value(span)) >= 6)


def candidate_secrets(text: Column) -> Column:
    """Valid candidates by start, then by kind in the order listed, with a hash in place of the secret."""
    kinds = {**STRICT, **WIDE}
    found = F.concat(*(F.filter(find_spans(text, kind, *pattern), _valid) for kind, pattern in kinds.items()))
    order = F.create_map(*(F.lit(x) for i, kind in enumerate(kinds) for x in (kind, i)))
    return F.sort_array(F.transform(found, lambda s: F.struct(
        s.start.alias("start"), order[s.kind].alias("rank"), s.kind.alias("kind"), s.end.alias("end"),
        F.xxhash64(F.lower(secret_value(s))).alias("secret"), s.kind.isin(*STRICT).alias("strict"),
    )))


def ownership(candidates: DataFrame) -> DataFrame:
    """(secret, repositories, owners): how many distinct ones hold each secret.

    Distinct pairs come first, so that a value copied into very many rows is
    reduced before it is gathered.
    """
    owners = candidates.select("secret", "owner").distinct().groupBy("secret").agg(F.count("owner").alias("owners"))
    repositories = candidates.select("secret", "repository").distinct().groupBy("secret").agg(
        F.count("repository").alias("repositories")
    )
    return owners.join(repositories, "secret")


def with_secrets(docs: DataFrame, repository: str, owner: str, text: str = "text") -> DataFrame:
    """Add an array column ``secrets`` (kind, start, end, strict, repositories, owners, live) to every document.

    A secret is live-looking while fewer than three owners hold its value, in
    any letter case. Strict candidates always stay; wider ones only if they
    look live. Spans are ordered by start, then by kind. Offsets count code
    points. Null owners and repositories aren't counted; a null text has no
    secrets. An existing ``secrets`` column is replaced, and the text column
    isn't returned.
    """
    kept = [c for c in docs.columns if c not in (text, "secrets")]
    found = saved(
        docs.select(
            F.struct(*kept).alias("doc"),
            F.col(repository).alias("repository"),
            F.col(owner).alias("owner"),
            candidate_secrets(F.coalesce(F.col(text), F.lit(""))).alias("found"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "secrets",
    )
    single = found.where(F.size("found") > 0).select("row", "repository", "owner", F.explode("found").alias("s"))
    single = single.withColumn("secret", F.col("s.secret"))
    s, live = F.col("s"), F.col("owners") < EXAMPLE_OWNERS
    span = F.struct(
        s.start.alias("start"), s["rank"].alias("rank"), s.kind.alias("kind"), s.end.alias("end"), s.strict.alias("strict"),
        F.col("repositories"), F.col("owners"), live.alias("live"),
    )
    judged = (
        single.select("row", "s", "secret").join(ownership(single), "secret").where(s.strict | live)
        .groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("secrets"))
    )
    none = F.array().cast(judged.schema["secrets"].dataType)
    return found.select("row", "doc").join(judged, "row", "left").select("doc.*", F.coalesce("secrets", none).alias("secrets"))
