"""SQL expressions for hours and days from seconds since the origin. Missing values yield null."""

from cardsift.functions import sql

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def hour_of_day(name: str) -> str:
    return f"int(pmod(floor({sql.finite(name)} / {SECONDS_PER_HOUR}), 24))"


def day_of_week(name: str) -> str:
    """Return days since the origin modulo 7. This is not a calendar weekday."""
    return f"int(pmod(floor({sql.finite(name)} / {SECONDS_PER_DAY}), 7))"


def day_number(name: str) -> str:
    """Return whole days since the origin, or null for times before it."""
    return f"if({sql.quote(name)} >= 0, floor({sql.finite(name)} / {SECONDS_PER_DAY}), null)"
