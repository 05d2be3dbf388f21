"""Date expressions that do not depend on the session time zone."""

MICROSECONDS_PER_DAY = 86_400_000_000


def utc_date(timestamp: str) -> str:
    """Return a SQL expression for the UTC date of a timestamp."""
    micros = f"unix_micros({timestamp})"
    return f"date_from_unix_date(int(({micros} - pmod({micros}, {MICROSECONDS_PER_DAY})) DIV {MICROSECONDS_PER_DAY}))"
