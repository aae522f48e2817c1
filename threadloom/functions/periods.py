"""Column expressions that read periods and kinds from file names and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A dump file is named RS_YYYY-MM (posts) or RC_YYYY-MM (comments), with an
# optional compression suffix; the period is the first YYYY-MM after an underscore.
DUMP_PERIOD_PATTERN = r"_(\d{4})-(\d{2})"
POST_PREFIX = "RS_"
COMMENT_PREFIX = "RC_"
# Delivered edge lists sit in folders named edges/YYYY_MM/.
EDGE_FOLDER_PATTERN = r"edges/(\d{4})_(\d{2})/"
# A month manifest line reads _YYYY-MM.
MANIFEST_PATTERN = r"^_(\d{4})-(\d{2})$"


def _int_group(name: Column | str, pattern: str, group: int) -> Column:
    text = F.regexp_extract(F.col(name) if isinstance(name, str) else name, pattern, group)
    return F.when(text != "", text).try_cast("int")


def dump_year(name: Column | str) -> Column:
    """Year of the first ``_YYYY-MM`` in a dump file name, NULL if there is none."""
    return _int_group(name, DUMP_PERIOD_PATTERN, 1)


def dump_month(name: Column | str) -> Column:
    """Month of the first ``_YYYY-MM`` in a dump file name, NULL if there is none."""
    return _int_group(name, DUMP_PERIOD_PATTERN, 2)


def dump_kind(name: Column | str) -> Column:
    """'post' for RS_ files, 'comment' for RC_ files, NULL otherwise."""
    c = F.col(name) if isinstance(name, str) else name
    return (F.when(c.startswith(POST_PREFIX), F.lit("post"))
            .when(c.startswith(COMMENT_PREFIX), F.lit("comment")))


def edge_file_year(name: Column | str) -> Column:
    return _int_group(name, EDGE_FOLDER_PATTERN, 1)


def edge_file_month(name: Column | str) -> Column:
    return _int_group(name, EDGE_FOLDER_PATTERN, 2)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def month_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0, so that consecutive calendar months differ by one."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return y * 12 + (m - 1)
