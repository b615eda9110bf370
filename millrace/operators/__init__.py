"""Reusable DataFrame operators."""

from millrace.operators.aggregate import count_by_key, grouping_level, key_occurrences, sum_by_key
from millrace.operators.join import greatest_per_key, lookup_join

__all__ = [
    "count_by_key", "greatest_per_key", "grouping_level",
    "key_occurrences", "lookup_join",
    "sum_by_key",
]
