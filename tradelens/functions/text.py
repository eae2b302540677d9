"""Review text normalisation and the text rules that fill missing labels.

Spark has no Unicode compatibility decomposition, so the normalisation runs as
one Arrow-batched pandas UDF; matching is a native ``rlike`` per label.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens import config

_FOLD = list(zip(config.TURKISH_FOLD_FROM, config.TURKISH_FOLD_TO))
_WHITESPACE = re.compile(r"\s+")


def normalize_text(text: str | None) -> str:
    """Strip, NFKD, drop combining marks, lower-case, fold Turkish letters, collapse white space."""
    if text is None:
        return ""
    if text.isascii():
        return " ".join(text.lower().split())
    text = unicodedata.normalize("NFKD", text.strip())
    for mark in filter(unicodedata.combining, set(text)):
        text = text.replace(mark, "")
    text = text.lower()
    for letter, plain in _FOLD:
        text = text.replace(letter, plain)
    return _WHITESPACE.sub(" ", text)


@F.pandas_udf(T.StringType())
def _normalize_batch(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: normalize_text(None if t is None or t is pd.NA else t))


def normalize_review(text: Column) -> Column:
    """Normalised review text for rule matching; null becomes ''."""
    return _normalize_batch(text)


def rule_alternation(patterns: list[str]) -> str:
    """One Unicode-aware regular expression that matches when any of the patterns does.

    Most patterns begin at a word's edge, which is then looked for once, not once per pattern.
    """
    at_edge = [p[2:] for p in patterns if p.startswith(r"\b") and "|" not in p]
    parts = [f"(?:{p})" for p in patterns if not p.startswith(r"\b") or "|" in p]
    if at_edge:
        parts.append(r"\b(?:" + "|".join(at_edge) + ")")
    return "(?U)" + "|".join(parts)


def rule_match(norm_text: Column, label: str, rules: dict[str, list[str]] | None = None) -> Column:
    """1.0 when any of the label's patterns occurs in the normalised text, otherwise null (never 0)."""
    rules = rules or config.TEXT_RULES
    return F.when(norm_text.rlike(rule_alternation(rules[label])), F.lit(1.0)).otherwise(
        F.lit(None).cast("double")
    )
