"""Shared helpers for the operators: metric definitions, exact currency arithmetic, dates, statistics and CSV parsing.

Expression helpers take and return Spark SQL strings, for use in ``selectExpr``, ``where`` and ``aggregate``.
"""
