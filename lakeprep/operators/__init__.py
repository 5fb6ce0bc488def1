"""Reusable DataFrame operators: joins, ordered neighbours, table writes."""
