"""Reusable DataFrame operators: de-duplication, statistics, scaling, top-k."""
