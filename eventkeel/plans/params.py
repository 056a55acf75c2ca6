"""Parameter checks of the analytics entry points.

Parameters are validated in plain Python before any plan is built, so a bad
request never reads data.
"""

import re
from datetime import timedelta

# Metric names and the event kind each one counts.
METRICS = {"clicks": "click", "views": "view", "purchases": "purchase"}
# Period names and their length.
PERIODS = {"1h": timedelta(hours=1), "24h": timedelta(hours=24), "7d": timedelta(days=7)}
# Metric/period pairs answered from the hourly click rollup.
ROLLUP_PAIRS = {("clicks", "24h"), ("clicks", "7d")}

_UUID_RE = re.compile(
    r"\A(?:[0-9a-fA-F]{32}|(?P<h>[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12})"
    r"|\{(?P<b>[0-9a-fA-F-]{36})\}|urn:uuid:(?P<u>[0-9a-fA-F-]{36}))\Z")
_HYPHENATED_RE = re.compile(r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\Z")


class InvalidParameter(ValueError):
    """A request parameter outside its allowed values."""

    def __init__(self, name: str, value, allowed: str):
        super().__init__(f"invalid parameter {name}={value!r}: {allowed}")
        self.name = name


def metric(value: str) -> str:
    if value not in METRICS:
        raise InvalidParameter("metric", value, "expected clicks, views or purchases")
    return value


def period(value: str) -> str:
    if value not in PERIODS:
        raise InvalidParameter("period", value, "expected 1h, 24h or 7d")
    return value


def unsigned(name: str, value, default: int) -> int:
    """An unsigned integer given as int or decimal text."""
    if value is None:
        return default
    if isinstance(value, bool):
        raise InvalidParameter(name, value, "expected an unsigned integer")
    if isinstance(value, int):
        if value < 0:
            raise InvalidParameter(name, value, "expected an unsigned integer")
        return value
    if isinstance(value, str) and re.fullmatch(r"[0-9]+", value):
        return int(value)
    raise InvalidParameter(name, value, "expected an unsigned integer")


def uuid_text(name: str, value: str) -> str:
    """Canonical lower-case hyphenated form of a UUID in any accepted spelling."""
    if not isinstance(value, str):
        raise InvalidParameter(name, value, "expected a UUID")
    m = _UUID_RE.match(value)
    inner = None
    if m:
        inner = m.group("h") or m.group("b") or m.group("u") or value
        if (m.group("b") or m.group("u")) and not _HYPHENATED_RE.match(inner):
            m = None
    if not m:
        raise InvalidParameter(name, value, "expected a UUID")
    digits = inner.replace("-", "").lower()
    return f"{digits[:8]}-{digits[8:12]}-{digits[12:16]}-{digits[16:20]}-{digits[20:]}"
