"""Column expressions and small DataFrame helpers shared by the operators."""

from gridcast.functions.columns import (
    clamp,
    clean_code,
    current_code,
    nan_to_null,
    normal_cdf,
    parse_number,
    round_to,
    sigmoid,
)
from gridcast.functions.dedupe import file_order, latest_per_key
