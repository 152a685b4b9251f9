"""Column expressions: missing values, species keys, numbers, flags, labels."""

from threatscape.functions.expressions import (
    MISSING_TOKENS,
    STATUS_CODES,
    STATUS_NAMES,
    THREATENED_CODES,
    TRUE_FLAGS,
    VALID_CODES,
    log_feature,
    missing_to_null,
    normalize_key,
    one_decimal,
    parse_flag,
    parse_number,
    status_label,
    status_name,
    status_ordinal,
    strip_space,
    threatened_label,
    threatened_status,
    zero_if_missing,
)

__all__ = [
    "MISSING_TOKENS", "STATUS_CODES", "STATUS_NAMES", "THREATENED_CODES", "TRUE_FLAGS",
    "VALID_CODES", "log_feature", "missing_to_null", "normalize_key", "one_decimal",
    "parse_flag", "parse_number", "status_label", "status_name", "status_ordinal",
    "strip_space", "threatened_label", "threatened_status", "zero_if_missing",
]
