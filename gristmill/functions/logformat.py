"""Column expressions that read the Combined Log Format.

A line is::

    client ident auth [dd/MMM/yyyy:HH:mm:ss +hhmm] "request" status bytes "referrer" "agent"

All fields come from one match of an anchored pattern, so the parser runs in the JVM inside
whole-stage code generation. A line is valid if it matches and ``try_to_timestamp`` finds its
date on the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, as written in the bracketed timestamp.
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

#: The timestamp layout of the format, for ``try_to_timestamp``.
TIMESTAMP_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# A quoted field ends at the first quote that no backslash precedes; escapes stay as written.
# Runs of plain characters are matched possessively so that a field of tens of thousands of
# characters costs a handful of loop iterations, not one stack frame per character.
_QUOTED = r'"((?:[^"\\]++|\\"|\\)*+)"'

_STRICT_TS = rf"[0-9]{{2}}/(?:{MONTHS})/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}}"

#: The whole line. Text after the agent's closing quote is ignored.
LINE_PATTERN = (
    r"^([^ ]+) ([^ ]+) ([^ ]+) \[(" + _STRICT_TS + r")\] " + _QUOTED
    + r" ([0-9]+) ([0-9]+|-) " + _QUOTED + " " + _QUOTED
)

#: The same layout with any bracketed text as the timestamp; tells a bad date from a bad line.
LOOSE_LINE_PATTERN = (
    r"^([^ ]+) ([^ ]+) ([^ ]+) \[([^\]]*)\] " + _QUOTED
    + r" ([0-9]+) ([0-9]+|-) " + _QUOTED + " " + _QUOTED
)

#: A parsed request: VERB target, optionally followed by HTTP/version.
REQUEST_PATTERN = r"^([A-Za-z]+) ([^ ]+)(?: HTTP/([^ ]+))?$"

GROUPS = {"client_ip": 1, "ident": 2, "auth": 3, "timestamp": 4, "request_text": 5,
          "status": 6, "bytes": 7, "referrer": 8, "agent": 9}


_SEP = "\u0000"


def _group(line: Column, name: str) -> Column:
    return F.regexp_extract(line, LINE_PATTERN, GROUPS[name])


def _cut(text: Column, pattern: str, groups: list[int]) -> Column:
    """Some groups of a pattern that matches the whole text, as an array from place 1 on, which has
    nothing there without a match. Read it with ``F.get``.

    ``regexp_replace`` rewrites a matching text into its groups joined by NUL and ``split`` cuts
    them apart: one match, however many groups are wanted. A text that doesn't match stays as it
    is and has no NUL to be cut at. One that holds a NUL itself takes a match for each group.
    """
    # A first, empty group tells a match from a text that stayed as it is.
    joined = _SEP + _SEP.join(f"${i}" for i in groups)
    parts = F.split(F.regexp_replace(text, pattern, joined), _SEP, -1)
    single = F.when(text.rlike(pattern), F.array(
        F.lit(""), *[F.regexp_extract(text, pattern, i) for i in groups]))
    return F.when(text.contains(_SEP), single).otherwise(parts)


def log_groups(line: Column, names: list[str]) -> Column:
    """The named groups of a line as an array from place 1 on; nothing there if it doesn't match."""
    return _cut(line, LINE_PATTERN + "(?s:.*)", [GROUPS[n] for n in names])


def request_groups(request_text: Column) -> Column:
    """(verb, target, version) of a request as an array from place 1 on; nothing there if it isn't
    ``VERB target [HTTP/version]``."""
    return _cut(request_text, REQUEST_PATTERN, [1, 2, 3])


#: The line group each typed column is read from.
COLUMN_GROUPS = {"client_ip": "client_ip", "ident": "ident", "auth": "auth", "ts": "timestamp",
                 "verb": "request_text", "request": "request_text",
                 "http_version": "request_text", "raw_request": "request_text",
                 "status": "status", "bytes": "bytes", "referrer": "referrer", "agent": "agent"}

REQUEST_COLUMNS = ["verb", "request", "http_version", "raw_request"]


def fields(names: list[str], g: Column, ts: Column, r: Column) -> dict[str, Column]:
    """Every typed column that the groups ``names``, given as ``g``, allow. ``ts`` is the line's
    instant and ``r`` its :func:`request_groups`."""
    at = {name: F.get(g, i + 1) for i, name in enumerate(names)}
    out = {"ts": ts}
    for column in ("client_ip", "ident", "auth", "referrer", "agent"):
        if column in at:
            out[column] = at[column]
    if "status" in at:
        out["status"] = at["status"].try_cast("int")
    if "bytes" in at:
        out["bytes"] = F.when(at["bytes"] != "-", at["bytes"].try_cast("bigint"))
    if "request_text" in at:
        out |= {"verb": F.get(r, 1), "request": F.get(r, 2), "http_version": F.nullif(F.get(r, 3), F.lit("")),
                "raw_request": F.when(F.get(r, 1).isNull(), at["request_text"])}
    return out


def instant(text: Column) -> Column:
    """The instant of a bracketed timestamp, or null when its date isn't real."""
    return F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT))


def timestamp(line: Column) -> Column:
    """The line's instant, or null when the line is malformed or its date is not real."""
    return instant(_group(line, "timestamp"))


def malformed_reason(line: Column) -> Column:
    """Why a line is invalid: ``blank``, ``bad_timestamp`` or ``no_match``; null when valid."""
    return (
        F.when(timestamp(line).isNotNull(), F.lit(None).cast("string"))
        .when(line.rlike(r"^[ \t\n\x0B\f\r]*$"), F.lit("blank"))
        .when(line.rlike(LOOSE_LINE_PATTERN), F.lit("bad_timestamp"))
        .otherwise(F.lit("no_match"))
    )


def hour_key(ts: Column, tz: str = "UTC", session_tz: str = "UTC") -> Column:
    """``yyyyMMddHH`` of an instant shown in ``tz``, whatever the session zone is."""
    return F.date_format(_in_zone(ts, tz, session_tz), "yyyyMMddHH")


def day_key(ts: Column, tz: str = "UTC", session_tz: str = "UTC") -> Column:
    """``yyyyMMdd`` of an instant shown in ``tz``."""
    return F.date_format(_in_zone(ts, tz, session_tz), "yyyyMMdd")


def _in_zone(ts: Column, tz: str, session_tz: str) -> Column:
    # from_utc_timestamp shifts the instant to tz's wall clock as if the session were UTC;
    # to_utc_timestamp then cancels the session zone that date_format adds back.
    shifted = F.from_utc_timestamp(ts, tz)
    if session_tz.upper() not in ("UTC", "Z", "GMT", "ETC/UTC", "+00:00"):
        shifted = F.to_utc_timestamp(shifted, session_tz)
    return shifted
