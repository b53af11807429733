"""Numeric kernels called from tasks for operations that have no Spark built-in."""
