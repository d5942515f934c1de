"""Column expressions shared by every job (all JVM-side built-ins)."""

from reelhouse.functions.parsing import (
    LENIENT_INT_PATTERN,
    field_at,
    full_name,
    gender_class,
    lenient_float,
    lenient_int,
    name_key,
    payload_text,
    split_fields,
    title_key,
)

__all__ = [
    "LENIENT_INT_PATTERN",
    "field_at",
    "full_name",
    "gender_class",
    "lenient_float",
    "lenient_int",
    "name_key",
    "payload_text",
    "split_fields",
    "title_key",
]
