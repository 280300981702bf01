"""Column expressions that turn the shop's raw option text into typed values.

Everything here is a plain ``pyspark.sql.Column`` built from Spark built-ins, so it
stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between the size name and its measurement, e.g. 'SMALL - H7" X W4"'.
SIZE_SEPARATOR = " - "
# Separator between height and width inside the measurement.
DIMENSION_SEPARATOR = " X "
# A plain decimal number: digits, optionally a point and more digits.
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"
# Wide enough to hold any parsed number before it is rounded to its target type.
_WIDE_DECIMAL = "decimal(38,18)"
# Local time of the shop: a fixed offset of five hours behind UTC.
LOCAL_OFFSET_HOURS = -5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal(text: Column | str, target: str) -> Column:
    """Parse text that must be a plain decimal number; anything else gives null.

    The value is first read at full precision and then converted to ``target``,
    which rounds half up (12.50 to decimal(10,0) gives 13).  ``try_cast`` keeps an
    oversized value from failing the whole job under ANSI mode.
    """
    t = _col(text)
    wide = F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(_WIDE_DECIMAL))
    return wide.try_cast(target)


def size_name(label: Column | str) -> Column:
    """The size before the first ' - ' of a label, or the whole label."""
    return F.get(F.split(_col(label), SIZE_SEPARATOR, 2), 0)


def size_measurement(label: Column | str) -> Column:
    """The text after the first ' - ' of a label; null when there is none."""
    return F.get(F.split(_col(label), SIZE_SEPARATOR, 2), 1)


def height_text(label: Column | str) -> Column:
    """Measurement before its first ' X ', with every 'H' and '"' removed."""
    m = size_measurement(label)
    return F.translate(F.get(F.split(m, DIMENSION_SEPARATOR, 2), 0), 'H"', "")


def width_text(label: Column | str) -> Column:
    """Measurement after its first ' X ', with every 'W' and '"' removed."""
    m = size_measurement(label)
    return F.translate(F.get(F.split(m, DIMENSION_SEPARATOR, 2), 1), 'W"', "")


def height(label: Column | str, target: str = "decimal(10,2)") -> Column:
    return plain_decimal(height_text(label), target)


def width(label: Column | str, target: str = "decimal(10,2)") -> Column:
    return plain_decimal(width_text(label), target)


def price_number_text(price_text: Column | str) -> Column:
    """Price text with '$' and ' USD' removed and outer spaces trimmed."""
    t = F.replace(F.replace(_col(price_text), F.lit("$"), F.lit("")), F.lit(" USD"), F.lit(""))
    return F.trim(t)


def price(price_text: Column | str, target: str = "decimal(10,2)") -> Column:
    """Parsed price; a thousands comma or any other junk gives null."""
    return plain_decimal(price_number_text(price_text), target)


def format_size_label(size: Column | str, height_col: Column | str, width_col: Column | str) -> Column:
    """Rebuild 'SIZE', 'SIZE - H7"' or 'SIZE - H7" X W4"' with truncated dimensions.

    A null size gives a null label; a null height drops the measurement; a null
    width keeps the height only.
    """
    s, h, w = _col(size), _col(height_col), _col(width_col)
    h_txt = F.floor(h).cast("bigint").cast("string")
    w_txt = F.floor(w).cast("bigint").cast("string")
    with_h = F.concat(s, F.lit(' - H'), h_txt, F.lit('"'))
    with_hw = F.concat(with_h, F.lit(' X W'), w_txt, F.lit('"'))
    return F.when(h.isNull(), s).when(w.isNull(), with_h).otherwise(with_hw)


def local_to_utc(local_ts: Column) -> Column:
    """A local wall-clock timestamp (UTC-5) expressed as a UTC wall-clock timestamp."""
    return local_ts - F.make_dt_interval(F.lit(0), F.lit(LOCAL_OFFSET_HOURS))


def local_date(utc_ts: Column | str) -> Column:
    """The shop's local calendar date (UTC-5) of a UTC wall-clock timestamp."""
    return F.to_date(_col(utc_ts) + F.make_dt_interval(F.lit(0), F.lit(LOCAL_OFFSET_HOURS)))


def wall_clock(value) -> Column:
    """A ``timestamp_ntz`` literal holding exactly this wall-clock time.

    Built from text, so neither the session's nor the machine's time zone
    shifts it (a plain ``lit`` of a datetime is an instant in the machine's zone).
    """
    return F.to_timestamp_ntz(F.lit(value.isoformat(sep=" ")))


def parse_local_clock(text: Column | str, fmt: str = "yyyy/MM/dd HH:mm:ss") -> Column:
    """Read a local wall-clock string such as '2024/02/14 11:09:28' as timestamp_ntz.

    Text that does not have the shape of the format gives null instead of failing.
    """
    t = _col(text)
    shape = r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
    return F.when(t.rlike(shape), F.to_timestamp_ntz(t, F.lit(fmt)))


def capitalize_first(text: Column | str) -> Column:
    """First character upper case, the rest lower case ('VERY BIG' gives 'Very big')."""
    t = _col(text)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))
