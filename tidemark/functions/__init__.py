"""Column expressions shared by the operators (all JVM-side built-ins)."""

from tidemark.functions.columns import (
    epoch_ntz,
    is_active,
    name_key,
    ntz,
    ntz_to_ltz,
    to_utc_ntz,
    valid_at,
)

__all__ = ["epoch_ntz", "is_active", "name_key", "ntz", "ntz_to_ltz", "to_utc_ntz", "valid_at"]
