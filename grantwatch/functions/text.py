"""Column expressions for names, patterns, statements and report cells.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(col: Column | str) -> Column:
    """Comparison key for names: letter case and trailing spaces do not matter."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def _regex_literal(ch: str) -> str:
    if ch.isascii() and not ch.isalnum():
        return "\\" + ch
    return ch


def like_to_regex(pattern: str, escape: str | None = None) -> str:
    """Translate a LIKE pattern (``%``, ``_``, ``[a-c]``, ``[^a]``) to an anchored Java regex.

    Without an escape character a backslash is an ordinary character, so
    ``CORP\\ann`` matches itself. With ``escape`` set, that character makes the
    next one literal.
    """
    out = ["(?s)^"]
    i, n = 0, len(pattern)
    while i < n:
        ch = pattern[i]
        if escape is not None and ch == escape and i + 1 < n:
            out.append(_regex_literal(pattern[i + 1]))
            i += 2
            continue
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        elif ch == "[":
            close = pattern.find("]", i + 2 if i + 1 < n and pattern[i + 1] == "^" else i + 1)
            if close == -1:
                out.append(_regex_literal(ch))
            else:
                body = pattern[i + 1:close]
                negate = body.startswith("^")
                if negate:
                    body = body[1:]
                parts = []
                for j, b in enumerate(body):
                    if b == "-" and 0 < j < len(body) - 1:
                        parts.append("-")
                    else:
                        parts.append(_regex_literal(b))
                out.append("[" + ("^" if negate else "") + "".join(parts) + "]")
                i = close
        else:
            out.append(_regex_literal(ch))
        i += 1
    out.append(r"\z")
    return "".join(out)


def like(col: Column | str, pattern: str, escape: str | None = None) -> Column:
    """LIKE that ignores letter case and trailing spaces, with bracket classes."""
    if pattern == "%":
        c = F.col(col) if isinstance(col, str) else col
        return c.isNotNull()
    return fold(col).rlike(like_to_regex(pattern.lower().rstrip(" "), escape))


def glob_to_regex(pattern: str) -> str:
    """A file wildcard (``*`` any run, ``?`` one character) as a case-insensitive regex."""
    out = ["(?is)^"]
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append(_regex_literal(ch))
    out.append(r"\z")
    return "".join(out)


def strip_line_breaks(col: Column | str) -> Column:
    """An event statement as matched against the allow-list: CR and LF removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, "\r\n", "")


def trim_spaces(col: Column | str) -> Column:
    """An allow-listed statement as matched: outer U+0020 spaces removed, tabs and breaks kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(" "))


PREVIEW_CHARS = 79  # the report shows 79 characters of a statement, then ' /cut'


def statement_preview(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.coalesce(F.substring(c, 1, PREVIEW_CHARS), F.lit("n/a")), F.lit(" /cut"))


def html_escape(col: Column) -> Column:
    """Escape text for an HTML cell: ampersand first, then angle brackets."""
    return F.replace(F.replace(F.replace(col, F.lit("&"), F.lit("&amp;")),
                               F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))


def ts_text(col: Column | str) -> Column:
    """A timestamp as report text, cut (not rounded) to whole seconds; NULL gives 'n/a'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.date_format(c, "yyyy-MM-dd HH:mm:ss"), F.lit("n/a"))


def flag_text(col: Column | str) -> Column:
    """A flag as '1' or '0'; NULL counts as '0'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c, F.lit("1")).otherwise(F.lit("0"))


def cell_text(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit("n/a"))
