"""Column functions: built-in Spark expressions, so they stay inside whole-stage codegen."""

from ahuflow.functions.columns import (
    epoch_ntz,
    micros_between,
    minmax_scale,
    minmax_unscale,
    nan_to_null,
    ntz_micros,
    rescale_channel,
    response_delta,
    round_minute,
    snap_level,
    step_calendar,
    sum_channels,
)
