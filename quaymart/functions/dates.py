"""SQL expression builders for dates, usable in both persistent views and DataFrames.

All expressions use UTC regardless of the session time zone. They contain no braces, so they can be
embedded in templates.
"""

_TIME_OF_DAY = r"\d\d?:\d\d?"
_US_TIME = rf"\A\d\d?/\d\d?/\d\d\d\d {_TIME_OF_DAY}(:\d\d?)?\z"
_ZONE = r" ?(Z|UTC|[+-]\d\d(:?\d\d)?)"
_ISO_TIME = rf"\A\d\d\d\d-\d\d?-\d\d?([ T]{_TIME_OF_DAY}(:\d\d?(\.\d+)?)?({_ZONE})?)?\z"

# Patterns and defaults for omitted ISO timestamp components: time, seconds and time zone.
_ISO_DEFAULTS = {
    r"\A[\d-]+\z": " 0:0",
    r"[ T]\d+:\d++(?!:)": ":0",
    r"[ T][\d:.]+\z": "Z",
}


def parse_time(column: str) -> str:
    """Read `3/7/2022 9:05[:30]` or an ISO day with optional time and zone; anything else is null.

    Both forms are spelt out in full and then cast, which is twice as fast as parsing by a pattern.
    """
    trimmed = iso_expr = f"trim({column})"
    for pattern, default in _ISO_DEFAULTS.items():
        iso_expr = f"regexp_replace({iso_expr}, r'{pattern}', '$0{default}')"
    year = f"substr(substring_index({trimmed}, '/', -1), 1, 4)"
    month_and_day = f"replace(substring_index({trimmed}, '/', 2), '/', '-')"
    time_of_day = (
        f"substring_index(substring_index({trimmed}, ' ', -1) || ':0', ':', 3)"
    )
    return f"""try_cast(CASE
        WHEN {trimmed} RLIKE r'{_US_TIME}' THEN concat({year}, '-', {month_and_day}, ' ', {time_of_day}, 'Z')
        WHEN {trimmed} RLIKE r'{_ISO_TIME}' THEN {iso_expr}
    END AS timestamp_ltz)"""


def utc_day(timestamp: str) -> str:
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def year_month(date: str) -> str:
    """Format a date as yyyy-MM, e.g. '2022-03'."""
    return f"date_format({date}, 'yyyy-MM')"


def month_start(month: str) -> str:
    """Return the first day of a month given as yyyy-MM, e.g. '2022-03'."""
    return f"try_cast({month} || '-01' AS date)"


def date_key(date: str) -> str:
    """Convert a date to an integer yyyyMMdd key, e.g. 20220307."""
    return f"year({date}) * 10000 + month({date}) * 100 + day({date})"


def day_of_week(date: str) -> str:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return f"bigint(dayofweek({date}) - 1)"
