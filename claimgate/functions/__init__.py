"""Column expressions shared by the operators (typing, missing values, domains)."""

from claimgate.functions.columns import (
    feed_of,
    first_listed,
    is_missing,
    money,
    nullify,
    numeric_kind,
    numeric_value,
    strict_date,
    strict_timestamp,
)
