"""Column expressions shared by the operators."""

from commentlab.functions.columns import (
    ALL_IDENTITY_COLUMNS, FALLBACK_CLASS, REQUIRED_COLUMNS, TOPIC_COLUMNS, TYPE_COLUMNS,
)
