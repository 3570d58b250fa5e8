"""Date labels in sheet headers and ISO-8601 text from historian replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Header searches, tried in order: month, day and year separated by '/', '-' or '.'.
HEADER_DATE_PATTERNS = (
    r"\b(\d{1,2})/(\d{1,2})/(\d{2,4})\b",
    r"\b(\d{1,2})-(\d{1,2})-(\d{2,4})\b",
    r"\b(\d{1,2})\.(\d{1,2})\.(\d{2,4})\b",
)

# A normalized date label: M/D/YY.
DATE_LABEL_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{2})$"

# Header validation reads a two-digit year up to this value as 20YY, above as 19YY.
HEADER_CENTURY_PIVOT = 30

# Label parsing reads a two-digit year from this value on as 19YY, below as 20YY.
LABEL_CENTURY_PIVOT = 69


def _midnight(year: Column, month: Column, day: Column) -> Column:
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(years=year, months=month, days=day, hours=zero, mins=zero, secs=zero)


def with_header_date_label(df: DataFrame, title: str, out: str) -> DataFrame:
    """Add ``out``: the first valid month-day-year date found in ``title``, as M/D/YY.

    Each pattern contributes only its first match. A match is accepted when it is a
    calendar date (two-digit years up to 30 read as 20YY, others as 19YY). M and D
    keep their zero padding; YY is the last two digits of the year. Null when no
    pattern yields a valid date. Each pattern is matched once, in its own column.
    """
    work = df
    names = []
    for i, pattern in enumerate(HEADER_DATE_PATTERNS):
        parts = f"_hd_parts{i}"
        work = work.withColumn(
            parts,
            F.array(*[F.regexp_extract(F.col(title), pattern, g) for g in (1, 2, 3)]),
        )
        month, day, year_text = (F.col(parts)[k] for k in range(3))
        yy = year_text.cast("int")
        year = F.when(F.length(year_text) == 2, F.when(yy <= HEADER_CENTURY_PIVOT, yy + 2000).otherwise(yy + 1900)).otherwise(yy)
        valid = (month != "") & _midnight(year, month.cast("int"), day.cast("int")).isNotNull()
        label = F.concat_ws("/", month, day, F.substring(year_text, -2, 2))
        name = f"_hd_label{i}"
        work = work.withColumn(name, F.when(valid, label))
        names.append(name)
    work = work.withColumn(out, F.coalesce(*[F.col(n) for n in names]))
    return work.drop(*names, *[f"_hd_parts{i}" for i in range(len(HEADER_DATE_PATTERNS))])


def is_date_label(label: Column) -> Column:
    return label.rlike(DATE_LABEL_PATTERN)


def parse_date_label(label: Column) -> Column:
    """Midnight of an M/D/YY label; 19YY from 69 on, else 20YY; null if not a calendar date."""
    parts = F.split(label, "/")
    month = F.try_element_at(parts, F.lit(1)).cast("int")
    day = F.try_element_at(parts, F.lit(2)).cast("int")
    yy = F.try_element_at(parts, F.lit(3)).cast("int")
    year = yy + F.when(yy >= LABEL_CENTURY_PIVOT, F.lit(1900)).otherwise(F.lit(2000))
    return F.when(is_date_label(label), _midnight(year, month, day))


def iso_to_utc(text: Column) -> Column:
    """An ISO-8601 instant; 'Z' or an offset is applied and no zone means UTC.

    Relies on a UTC session clock (see ``plantkit.session.use_utc``). Text that is
    not ISO-8601 fails the run.
    """
    parsed = F.try_to_timestamp(text)
    return F.when(text.isNull(), F.lit(None).cast("timestamp")).when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("not an ISO-8601 timestamp: "), text))
    )
