"""Whole-page text and title of an HTML payload, as column expressions.

Extraction rules, applied in this order:

1. decode the payload as UTF-8, each invalid byte sequence becoming U+FFFD;
2. remove comments;
3. remove ``script`` and ``style`` elements with their content, up to the first
   matching closing tag;
4. remove the inline tags ``a b i em strong span font`` and keep their text,
   without adding a space (so a tag inside a word does not split it);
5. replace every other tag, from ``<`` followed by a letter, ``/`` or ``!`` to
   the next ``>``, by one space;
6. decode character references (named, decimal and hexadecimal);
7. collapse runs of space, tab, CR, LF and FF to one space and trim.

Tag names match without regard to case.  The title is the text of the first
``title`` element put through steps 4 to 7, or ``""`` when the page has none.

Steps 1 to 5 and 7 are built-in regular expressions that run inside the JVM.
Only step 6 runs in Python, over the remaining text of pages with an ampersand,
because the HTML5 table of named references has more than two thousand entries
and no built-in function decodes them.  Its UDF takes rows a hundred at a time:
Arrow batches hold thousands of pages, and a worker's memory would grow with
the number of pages in a partition.
"""

from __future__ import annotations

import html
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# A tag's name ends at white space, "/" or ">", so <script-x> is no script.
COMMENT = r"(?s)<!--.*?-->"
SCRIPT_OR_STYLE = (r"(?is)<script(?=[\s/>])[^>]*>.*?</script(?=[\s/>])[^>]*>"
                   r"|<style(?=[\s/>])[^>]*>.*?</style(?=[\s/>])[^>]*>")
INLINE_TAG = r"(?i)</?(?:a|b|i|em|strong|span|font)(?=[\s/>])[^>]*>"
OTHER_TAG = r"<[A-Za-z/!][^>]*>"
FIRST_TITLE = r"(?is)<title(?=[\s/>])[^>]*>(.*?)</title(?=[\s/>])[^>]*>"
COLLAPSIBLE_SPACE = r"[ \t\r\n\f]+"
# Numeric references beyond any character; the decoder cannot read very long ones.
OUT_OF_RANGE = re.compile(r"&#(?:[xX]0*[1-9a-fA-F][0-9a-fA-F]{6,}|0*[1-9][0-9]{7,});?", re.ASCII)
LEADING_ZEROS = re.compile(r"(&#[xX]?)0{20,}(?=[0-9a-fA-F])", re.ASCII)


def decode_references(text: str) -> str:
    """``text`` with character references decoded, out-of-range numbers as U+FFFD."""
    if "&" not in text:
        return text
    return html.unescape(LEADING_ZEROS.sub(r"\1", OUT_OF_RANGE.sub("\ufffd", text)))


def decode_or_error(text: str | None) -> tuple[str | None, str | None]:
    """Decoded text and no error, or no text and the reason, so that a text that
    cannot be decoded does not stop the others."""
    try:
        return None if text is None else decode_references(text), None
    except Exception as error:  # any fault of one page stays with that page
        return None, f"{type(error).__name__}: {error}"


# Marked as not deterministic so that a filter on its result is not moved below
# it, where every text would be decoded a second time.
_decoded = F.udf(decode_or_error, StructType().add("text", "string").add("error", "string"),
                 useArrow=False).asNondeterministic()


def decode_character_references(text: Column) -> Column:
    """``text`` and ``error`` of a text with its HTML character references decoded
    (see ``decode_or_error``).  Texts without an ampersand stay in the JVM."""
    encoded = text.contains("&")
    plain = F.struct(text.alias("text"), F.lit(None).cast("string").alias("error"))
    return F.when(encoded, _decoded(F.when(encoded, text))).otherwise(plain)


def payload_text(payload: Column) -> Column:
    """Payload bytes as a string, invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def strip_hidden(text: Column) -> Column:
    """Steps 2 and 3: drop comments, scripts and styles."""
    return F.regexp_replace(F.regexp_replace(text, COMMENT, ""), SCRIPT_OR_STYLE, "")


def strip_tags(text: Column) -> Column:
    """Steps 4 and 5: unwrap inline tags and turn other tags into spaces."""
    return F.regexp_replace(F.regexp_replace(text, INLINE_TAG, ""), OTHER_TAG, " ")


def collapse_space(text: Column) -> Column:
    """Step 7."""
    return F.trim(F.regexp_replace(text, COLLAPSIBLE_SPACE, " "))


def first_title_markup(visible_markup: Column) -> Column:
    """Inner markup of the first title element, ``""`` when there is none."""
    return F.regexp_extract(visible_markup, FIRST_TITLE, 1)
