"""Column expressions: time reading, number reading and seeded hashing."""

from flowlens.functions.hashing import row_identity, seeded_md5
from flowlens.functions.numbers import is_finite, is_nan, is_not_finite, read_number, size_ratio
from flowlens.functions.time import (
    minute_bucket,
    parse_flow_time,
    strip_meridiem,
    utc_day,
    utc_text,
)

__all__ = [
    "is_finite", "is_nan", "is_not_finite", "minute_bucket", "parse_flow_time",
    "read_number", "row_identity", "seeded_md5", "size_ratio", "strip_meridiem",
    "utc_day", "utc_text",
]
