"""Column expressions that extract the host from a URL and visible text from HTML."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally.llm.text import null_to_empty

# HTML elements that start a new line of text.
BLOCK_TAGS = (
    "address|article|aside|blockquote|body|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|head|header|hr|"
    "li|main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul"
)

# The most common HTML entities. The ampersand must come last to avoid double decoding.
HTML_ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&copy;": "©",
    "&amp;": "&",
}


def extract_host(url: Column | str) -> Column:
    """Extract a URL's lowercase host without user info, port or trailing dot; null if there is no host."""
    authority_pattern = (
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
    )
    return F.nullif(
        F.rtrim(F.lower(F.regexp_extract(url, authority_pattern, 1)), F.lit(".")),
        F.lit(""),
    )


def extract_visible_text(html: Column | str) -> Column:
    """Strip markup, scripts, styles and comments from HTML, returning the text as trimmed, non-blank lines."""
    hidden_pattern = r"!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z)"
    text = F.regexp_replace(
        null_to_empty(html),
        rf"<(?is:{hidden_pattern}|/?(?:{BLOCK_TAGS})\b[^<>]*+>)",
        "\n",
    )
    text = F.regexp_replace(text, r"<[A-Za-z/!?][^<>]*+>", "")
    for entity, character in HTML_ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    lines = F.transform(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\r\f"))
    )
    return F.array_join(F.array_remove(lines, ""), "\n")
