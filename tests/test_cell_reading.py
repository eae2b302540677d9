"""How time cells and reviews are read."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import functions as F

from tradelens import config
from tradelens.functions import parsing
from tradelens.functions.text import normalize_text, rule_alternation


def test_times_keep_their_layouts(spark):
    cells = {
        "2025-01-02 03:04": "2025-01-02 03:04:00",
        " 2025-01-02T03:04:05.1234567 ": "2025-01-02 03:04:05.123456",
        "2025-01-02 03:04:05\n": "2025-01-02 03:04:05",
        "2025-01-02 03:04:05 ": "2025-01-02 03:04:05",
        "2025.01.02 03:04:05": "2025-01-02 03:04:05",
        "02.01.2025 03:04": "2025-01-02 03:04:00",
        "2025-01-02": "2025-01-02 00:00:00",
        "2025-01-02\r\n": "2025-01-02 00:00:00",
        "2025-02-30": None,
        "02.01.2025": None,
        "2025-01-02 03:04:05.": None,
    }
    df = spark.createDataFrame(list(enumerate(cells)), "n int, cell string")
    rows = df.select("n", parsing.parse_timestamp(F.col("cell")).alias("t")).orderBy("n").collect()
    shown = [None if r.t is None else str(r.t) for r in rows]
    assert shown == list(cells.values())


def test_reviews_are_folded_as_by_the_plain_rule():
    def plain(text):
        text = unicodedata.normalize("NFKD", text.strip())
        text = "".join(c for c in text if not unicodedata.combining(c)).lower()
        return re.sub(r"\s+", " ", text.translate(str.maketrans(config.TURKISH_FOLD_FROM, config.TURKISH_FOLD_TO)))

    for text in ["", " A  b\t", "\x1cx\x85", "ÇOK  GEÇ kapatılmış ", "¨ a", "İIıi ＦＯＭＯ", " é́\n\nz"]:
        assert normalize_text(text) == plain(text)


def test_word_edge_is_looked_for_once(spark):
    patterns = [r"\bgec\b", r"\bcok gec kapat\b", r"bias.*tersine", r"\ba|b\b"]
    pattern = rule_alternation(patterns)
    assert pattern.count(r"\b(?:") == 1
    texts = ["gec", "gecti", "x cok gec kapat", "xbias y tersinex", "xb", "bx", "", "gece cok gec kapatti"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    either = F.lit(False)
    for p in patterns:
        either = either | F.col("t").rlike("(?U)" + p)
    assert df.where(F.col("t").rlike(pattern) != either).count() == 0
