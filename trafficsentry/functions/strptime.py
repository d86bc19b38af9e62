"""Parse start times with the strptime-style formats of the switch catalog.

Each switch declares a format such as '%d-%m-%Y %H:%M:%S'. A format is turned
into a regular expression that follows strptime's own rules: numeric fields may
lack leading zeros, the whole text must match, and '%y' reads 69-99 as 19xx and
00-68 as 20xx. One replacement puts the fields in ISO order and one cast reads
them, so impossible dates such as 31 February give null. The expression names
its input once, which keeps it small wherever Spark repeats it in a plan.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns strptime uses for the supported directives (leading zeros optional).
DIRECTIVE_PATTERNS = {
    "d": r"3[01]|[12][0-9]|0[1-9]|[1-9]",
    "m": r"1[0-2]|0[1-9]|[1-9]",
    "Y": r"[0-9][0-9][0-9][0-9]",
    "y": r"[0-9][0-9]",
    "H": r"2[0-3]|[0-1][0-9]|[0-9]",
    "M": r"[0-5][0-9]|[0-9]",
    "S": r"6[0-1]|[0-5][0-9]|[0-9]",
}

DEFAULT_DATE_FORMAT = "%d-%m-%Y %H:%M:%S"


class UnsupportedFormat(ValueError):
    """A date format holds no directive, an unknown directive or a repeated one."""


def _tokens(fmt: str) -> list[tuple[str, str]]:
    """Split a format into ('directive', letter) and ('literal', text) tokens."""
    tokens: list[tuple[str, str]] = []
    i = 0
    while i < len(fmt):
        ch = fmt[i]
        if ch == "%":
            if i + 1 >= len(fmt):
                raise UnsupportedFormat(f"format {fmt!r} ends with a lone '%'")
            nxt = fmt[i + 1]
            if nxt == "%":
                tokens.append(("literal", "%"))
            else:
                tokens.append(("directive", nxt))
            i += 2
        else:
            tokens.append(("literal", ch))
            i += 1
    return tokens


def validate_format(fmt: str | None) -> str | None:
    """The problem with a date format, or None when it can be parsed."""
    if fmt is None:
        return "no format"
    try:
        tokens = _tokens(fmt)
    except UnsupportedFormat as exc:
        return str(exc)
    directives = [value for kind, value in tokens if kind == "directive"]
    if not directives:
        return "no directive"
    unknown = sorted({d for d in directives if d not in DIRECTIVE_PATTERNS})
    if unknown:
        return "unsupported directive " + ", ".join("%" + d for d in unknown)
    if len(set(directives)) != len(directives):
        return "repeated directive"
    if "Y" in directives and "y" in directives:
        return "both %Y and %y"
    return None


_MARK = "\u0001"


def iso_rewrite(fmt: str) -> tuple[str, str]:
    """A Java regular expression for a format, and the replacement that puts its fields in ISO order.

    The fields are followed by a mark and the rest of the text: like strptime, this takes
    the first match of the fields, and only an empty rest makes it a time. Any other text
    matches the second branch, which leaves the fields empty.
    """
    problem = validate_format(fmt)
    if problem is not None:
        raise UnsupportedFormat(f"date format {fmt!r}: {problem}")
    parts = []
    fields = {"Y": "1900", "m": "1", "d": "1", "H": "0", "M": "0", "S": "0"}
    groups = 0
    for kind, value in _tokens(fmt):
        if kind == "literal":
            parts.append(r"\s+" if value.isspace() else re.escape(value))
            continue
        groups += 1
        if value == "d":
            # Inside a text, a space may stand for the leading zero of a day.
            parts.append(f"(?:({DIRECTIVE_PATTERNS['d']})|(?<=.) ([1-9]))")
            fields["d"] = f"${groups}${groups + 1}"
            groups += 1
        elif value == "Y":
            # There is no year 0: it matches, but leaves the field empty.
            parts.append(f"(?:0000|({DIRECTIVE_PATTERNS['Y']}))")
            fields["Y"] = f"${groups}"
        else:
            parts.append(f"({DIRECTIVE_PATTERNS[value]})")
            fields["Y" if value == "y" else value] = f"${groups}"
    # Runs of whitespace in a format match any run of whitespace, as in strptime.
    pattern = re.sub(r"(\\s\+)+", r"\\s+", "".join(parts))
    return rf"(?is)^{pattern}(.*)\z|^.*\z", "{Y}-{m}-{d} {H}:{M}:{S}".format(**fields) + f"{_MARK}${groups + 1}"


def iso_text(text: Column, fmt: str) -> Column:
    """Text in one literal format as ISO date and time, a mark and the rest."""
    pattern, replacement = iso_rewrite(fmt)
    found = F.regexp_replace(text, F.lit(pattern), F.lit(replacement))
    if "y" in [value for kind, value in _tokens(fmt) if kind == "directive"]:
        found = F.regexp_replace(found, "^(?=(?:[0-5][0-9]|6[0-8])-)", "20")
        found = F.regexp_replace(found, "^(?=(?:69|[7-9][0-9])-)", "19")
    return found


def time_of_iso(text: Column) -> Column:
    """The time in an iso_text without a rest; null for impossible dates too."""
    return F.regexp_extract(text, f"^([^{_MARK}]+){_MARK}\\z", 1).try_cast("timestamp_ntz")


def strptime_column(text: Column, fmt: str) -> Column:
    """Parse text with one literal strptime format into TIMESTAMP_NTZ; null on failure."""
    return time_of_iso(iso_text(text, fmt))


def parse_with_formats(text: Column, format_col: Column, formats: list[str]) -> Column:
    """Parse text with the per-row format in format_col into TIMESTAMP_NTZ; null on failure.

    formats lists the distinct formats that can occur (from the catalog plus the
    fallback), one rewrite branch each; unparseable formats give null.
    """
    found = F.when(F.lit(False), F.lit(None).cast("string"))
    for fmt in sorted({f for f in formats if validate_format(f) is None}):
        found = found.when(format_col == F.lit(fmt), iso_text(text, fmt))
    return time_of_iso(found)
