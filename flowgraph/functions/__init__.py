"""Column expressions: text cleaning, time parsing, numeric fills and node identity."""

from flowgraph.functions.ids import node_id, subnet_key
from flowgraph.functions.numeric import (
    float_vector,
    is_finite,
    lenient_number,
    log_compress,
    privileged,
    sanitize_vector,
    zero_if_nonfinite,
    zero_if_null,
)
from flowgraph.functions.text import (
    MISSING_TOKENS,
    clean_endpoint,
    clean_label,
    is_missing,
    missing_as_empty,
    missing_as_nan,
    strip_space,
)
from flowgraph.functions.times import (
    as_instant,
    epoch_micros,
    floor_time,
    minutes_between,
    parse_day_first,
    parse_iscx_time,
    seconds_between,
)

__all__ = [
    "MISSING_TOKENS",
    "as_instant",
    "clean_endpoint",
    "clean_label",
    "epoch_micros",
    "float_vector",
    "floor_time",
    "is_finite",
    "is_missing",
    "lenient_number",
    "log_compress",
    "minutes_between",
    "missing_as_empty",
    "missing_as_nan",
    "node_id",
    "parse_day_first",
    "parse_iscx_time",
    "privileged",
    "sanitize_vector",
    "seconds_between",
    "strip_space",
    "subnet_key",
    "zero_if_nonfinite",
    "zero_if_null",
]
