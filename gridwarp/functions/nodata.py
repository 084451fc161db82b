"""Nodata handling: casting a sentinel to a pixel type and choosing the effective one."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Value range of each integer pixel type; float types are listed separately.
INTEGER_RANGES = {
    "uint8": (0, 255),
    "uint16": (0, 65535),
    "int16": (-32768, 32767),
    "uint32": (0, 4294967295),
    "int32": (-2147483648, 2147483647),
}
FLOAT_TYPES = ("float32", "float64")
PIXEL_TYPES = tuple(INTEGER_RANGES) + FLOAT_TYPES


def _truncate(v: Column) -> Column:
    return F.when(v >= 0, F.floor(v)).otherwise(F.ceil(v)).cast("double")


def cast_ok(value: Column, dtype: Column) -> Column:
    """Whether ``value`` can serve as nodata for ``dtype`` (integers must fit after truncation)."""
    expr = F.lit(None).cast("boolean")
    for name, (lo, hi) in INTEGER_RANGES.items():
        fits = ~F.isnan(value) & (value > F.lit(lo - 1.0)) & (value < F.lit(hi + 1.0))
        expr = F.when(dtype == name, F.coalesce(fits, F.lit(False))).otherwise(expr)
    return F.when(dtype.isin(*FLOAT_TYPES), value.isNotNull()).otherwise(expr)


def cast_nodata(value: Column, dtype: Column) -> Column:
    """The sentinel as the pixel type stores it, as a double; NULL when it cannot be stored."""
    ints = F.when(cast_ok(value, dtype), _truncate(value))
    return (
        F.when(dtype == "float64", value)
        .when(dtype == "float32", value.cast("float").cast("double"))
        .when(dtype.isin(*INTEGER_RANGES), ints)
    )


def parse_override(text: str | None) -> float | None:
    """Parse a nodata override given as text; ``None`` means no override."""
    if text is None:
        return None
    return float(text)


def resolve_nodata(file_nodata: Column, dtype: Column, override: str | None) -> Column:
    """Effective nodata: a given override always beats the file's sentinel, both cast to the dtype."""
    value = parse_override(override)
    if value is None:
        return cast_nodata(file_nodata, dtype)
    return cast_nodata(F.lit(value).cast("double"), dtype)


def round_to_dtype(value: Column, dtype: Column) -> Column:
    """Resampled values as the output type stores them: integers ``floor(v + 0.5)`` clamped."""
    expr = value
    for name, (lo, hi) in INTEGER_RANGES.items():
        r = F.least(F.greatest(F.floor(value + 0.5).cast("double"), F.lit(float(lo))), F.lit(float(hi)))
        expr = F.when(dtype == name, r).otherwise(expr)
    return F.when(dtype == "float32", value.cast("float").cast("double")).otherwise(expr)


def is_masked(value: Column, nodata: Column) -> Column:
    """True for pixels equal to nodata or NaN; a NULL nodata masks only NaN."""
    return F.isnan(value) | F.coalesce(value == nodata, F.lit(False))
