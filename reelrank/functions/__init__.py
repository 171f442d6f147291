"""Column expressions shared by the jobs; all run inside the JVM."""

from reelrank.functions.text import (  # noqa: F401
    CONTROL_AND_SPACE,
    FIELD_SEPARATOR,
    INT_TOKEN_PATTERN,
    int_token,
    split_catalog_body,
    strip_control,
)
