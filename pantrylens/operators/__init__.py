"""Analyses implemented as DataFrame transformations.

Unless documented otherwise, functions expect *prepared* tables: one row per key, including the
derived columns from ``measures``. County names must match exactly. Nulls sort first in ascending
order and last in descending order.
"""
