"""Reusable relational operators built from DataFrame primitives."""

from remitflow.operators.dedup import latest_by_key
from remitflow.operators.attempts import number_attempts

__all__ = ["latest_by_key", "number_attempts"]
