"""Column-level building blocks: time conversion, safe ratios, tokens and flags."""

from pesoflow.functions.expressions import (
    from_epoch,
    local_date,
    parse_timestamp,
    price_fallback,
    safe_ratio,
    surrogate_key,
    to_local_time,
    utc_date,
    zero_fill,
)
