"""Mark chosen words in the visible text of an HTML page."""

from __future__ import annotations

import re
from collections.abc import Set

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankforge.functions import html as H

# What text extraction removes, in its order; a later pattern sees the page without the earlier ones.
HIDDEN = [re.compile(p, re.ASCII) for p in (H.COMMENT, H.SCRIPT_OR_STYLE)]
TITLE = re.compile(H.FIRST_TITLE, re.ASCII)
TAGS = [re.compile(p, re.ASCII) for p in (H.INLINE_TAG, H.OTHER_TAG)]
WORD = re.compile(r"[^ \t\n\x0b\f\r]+")


def visible_runs(markup: str) -> list[tuple[int, int]]:
    """Start and end of each stretch of visible text between the tags of a page.

    Comments, scripts, styles and tags are found as text extraction finds them:
    one kind after another, each in what the earlier ones left.  Titles are not
    shown on the page and count as hidden.
    """
    rest, places = markup, np.arange(len(markup))
    shown = np.ones(len(markup), dtype=bool)
    for pattern in (*HIDDEN, TITLE, *TAGS):
        left = np.ones(len(rest), dtype=bool)
        for found in pattern.finditer(rest):
            left[found.start():found.end()] = False
        shown[places[~left]] = False
        if pattern is not TITLE:  # tags are sought inside titles as well
            rest, places = pattern.sub("", rest), places[left]
    edges = np.flatnonzero(np.diff(shown, prepend=False, append=False)).tolist()
    return list(zip(edges[::2], edges[1::2], strict=True))


def mark_words(markup: str, words: Set[str]) -> tuple[str, int]:
    """``markup`` with ``<mark>`` around each visible word that is one of the
    lower-case ``words``, and how many there are."""
    parts, at, marks = [], 0, 0
    for start, end in visible_runs(markup):
        for word in WORD.finditer(markup, start, end):
            if word[0].lower() in words:
                parts += markup[at:word.start()], "<mark>", word[0], "</mark>"
                at, marks = word.end(), marks + 1
    return "".join([*parts, markup[at:]]), marks


@F.pandas_udf(StructType().add("html", "string").add("n_marks", "long"))
def marked(markup: pd.Series, words: pd.Series) -> pd.DataFrame:
    """``mark_words`` for each page and its array of words."""
    return pd.DataFrame([mark_words(m or "", set(w)) for m, w in zip(markup, words, strict=True)], columns=["html", "n_marks"])
