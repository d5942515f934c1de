"""Reusable DataFrame operators: relational helpers, graph iterations, sampling."""
