"""Reusable, domain-agnostic DataFrame operators.

They are designed for heavily skewed data, where a single key may account for a third of all rows.
"""
