"""Column expressions for normalising and keying free text.

Everything here builds native Spark expressions (``regexp_replace``,
``split``, array functions), so the work stays inside whole-stage codegen.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from medweave.functions import rules as R


def _rewrite(text: Column, rules: list[tuple[str, str]]) -> Column:
    for pattern, replacement in rules:
        text = F.regexp_replace(text, R.ascii_word_boundaries(pattern), replacement)
    return text


def normalise_synonyms(text: Column) -> Column:
    """Rewrite interchangeable wordings to one spelling (descriptions and names)."""
    return _rewrite(text, R.SYNONYM_RULES)


def normalise_forms(text: Column) -> Column:
    """Rewrite dose-form abbreviations, plurals and bracketed forms."""
    return _rewrite(text, R.FORM_RULES)


def _literal_phrase(phrase: str) -> str:
    edge = "[A-Za-z0-9_]"
    return f"(?<!{edge}){re.escape(phrase)}(?!{edge})"


def spelling_rules() -> list[tuple[str, str]]:
    """Brand hyphenations and old spellings as (pattern, replacement)."""
    old = [(_literal_phrase(o), n.replace("$", "\\$")) for o, n in R.OLD_SPELLINGS]
    return list(R.BRAND_HYPHEN_RULES) + old


def normalise_spellings(text: Column) -> Column:
    """Rewrite brand hyphenations and old ingredient names to current ones.

    The 99 rewrites sit behind one combined guard, so text that mentions none
    of them (nearly all of it) pays for a single scan.
    """
    rules = spelling_rules()
    guard = "|".join(R.ascii_word_boundaries(p) for p, _ in rules)
    return F.when(text.rlike(guard), _rewrite(text, rules)).otherwise(text)


def normalise_dose_separators(text: Column) -> Column:
    """A hyphen between two doses becomes '/'; two passes cover any chain."""
    for _ in range(2):
        text = F.regexp_replace(text, R.DOSE_SEPARATOR_PATTERN, R.DOSE_SEPARATOR_REPLACEMENT)
    return text


def normalise_units(text: Column) -> Column:
    """Correct common unit spellings and litre volumes."""
    return _rewrite(text, R.UNIT_RULES)


def normalise_description(text: Column) -> Column:
    """The full rewrite chain, in order: synonyms, forms, spellings, dose separators, units."""
    text = normalise_synonyms(text)
    text = normalise_forms(text)
    text = normalise_spellings(text)
    text = normalise_dose_separators(text)
    return normalise_units(text)


def compose_with_form(text: Column, form: Column) -> Column:
    """Append the typed form unless it is absent, a placeholder or already said."""
    keep_bare = (
        form.isNull()
        | (form == F.lit(" "))
        | form.contains(R.FORM_PLACEHOLDER)
        | F.coalesce(F.instr(text, form) > 0, F.lit(False))
        | (form == F.lit(""))
    )
    return F.when(keep_bare, text).otherwise(F.concat(text, F.lit(" "), form))


def blocked(text: Column) -> Column:
    """True when the text matches a curated unmappable pattern; null text is never blocked."""
    any_pattern = reduce(or_, [text.rlike(R.ascii_word_boundaries(p)) for p in R.BLOCK_PATTERNS])
    vitamin = text.rlike(R.VITAMIN_START_PATTERN) & ~text.rlike(R.VITAMIN_SPECIFIC_PATTERN)
    return F.coalesce(any_pattern | vitamin, F.lit(False))


_SIGNATURE_SEPARATORS = r"\[|\]|\(|\)|\+|&| in |/| for | x |-|\|"


def token_signature(text: Column) -> Column:
    """Order-free, duplicate-free token key: reordered or repunctuated texts collide."""
    spaced = F.regexp_replace(text, _SIGNATURE_SEPARATORS, " ")
    spaced = F.regexp_replace(spaced, r"([0-9]+\.?,?[0-9]*)", " $1 ")
    tokens = F.array_remove(F.array_sort(F.array_distinct(F.split(spaced, " "))), "")
    return F.array_join(tokens, ",")


def containment_tokens(text: Column) -> Column:
    """Tokens for containment tests: runs of letters, digits and hyphens."""
    return F.array_remove(F.split(F.lower(text), "[^-a-z0-9]"), "")


def numbers_in(text: Column) -> Column:
    """The set of number strings in a text, '.5' read as '0.5', sorted and distinct."""
    found = F.regexp_extract_all(text, F.lit(R.NUMBER_PATTERN), 0)
    fixed = F.transform(found, lambda n: F.when(n.startswith("."), F.concat(F.lit("0"), n)).otherwise(n))
    return F.array_sort(F.array_distinct(fixed))


def numbers_agree(a: Column, b: Column) -> Column:
    """True when both texts hold the same set of numbers (units, order, repeats ignored)."""
    return numbers_in(F.coalesce(a, F.lit(""))) == numbers_in(F.coalesce(b, F.lit("")))


def remove_bracketed(text: Column) -> Column:
    """Delete from the first '(' to the last ')' (greedy)."""
    return F.regexp_replace(text, r"\(.*\)", "")


def remove_strengths(text: Column) -> Column:
    """Delete strength-and-unit pairs such as ' 1.26%' or ' 500mg'."""
    return F.regexp_replace(text, R.STRENGTH_PAIR_PATTERN, "")


def strip_to_ingredient(text: Column, stop_words: Column) -> Column:
    """Reduce a lower-cased text to ingredient words.

    ``stop_words`` is an array column of words that are not ingredients; a
    literal array folds into the plan as a constant.
    """
    unbracketed = remove_bracketed(text)
    tokens = F.split(unbracketed, " ")
    kept = F.array_except(tokens, stop_words)
    return remove_strengths(F.array_join(kept, " "))
