"""Tokenising text into word and punctuation runs, as column expressions.

A token is a maximal run of word characters (Unicode letters, Unicode numbers,
underscore) or a maximal run of characters that are neither word characters
nor white space. Case is kept and nothing is dropped, so concatenating the
tokens gives the text with its white space removed.

Everything here is a JVM-side expression (``regexp_extract_all`` plus
higher-order array functions): no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Word runs, or runs of anything that is neither a word character nor white
#: space. White space is: Unicode space separators, tab through carriage
#: return, the information separators \x1c-\x1f, and next-line \x85.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_\p{Z}\t-\r\x1c-\x1f\x85]+"


def tokens(text: Column | str) -> Column:
    """Tokens of one text; null or blank text gives an empty array."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), F.lit(0)),
                      F.array().cast("array<string>"))


def thread_tokens(text: Column | str, comments: Column | str) -> Column:
    """Body tokens, then the tokens of each comment in order; repeats kept.

    ``comments`` must be an array without null entries (normalised posts
    guarantee that), and a null body counts as empty.
    """
    body = F.col(text) if isinstance(text, str) else text
    bodies = F.col(comments) if isinstance(comments, str) else comments
    texts = F.concat(F.array(F.coalesce(body, F.lit(""))),
                     F.coalesce(bodies, F.array().cast("array<string>")))
    return F.flatten(F.transform(texts, lambda t: tokens(t)))
