"""Exact distributed algorithms for whole-table computations that would run in a single task if written naively."""
