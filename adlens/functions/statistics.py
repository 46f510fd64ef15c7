"""Correlation and linear regression aggregates that return null when the result is undefined.

Spark's built-in ``corr`` raises on a constant series in ANSI mode, and merging partial variances can give a
constant series a tiny non-zero variance. Comparing the minimum and maximum avoids both problems.
All aggregates use only rows where both series are non-null.
"""


def has_variance(value: str, paired_with: str) -> str:
    """Build an aggregate that checks whether ``value`` varies across rows where ``paired_with`` is not null."""
    paired_value = f"if(({paired_with}) IS NULL, NULL, {value})"
    return f"min({paired_value}) < max({paired_value})"


def pearson(x: str, y: str) -> str:
    """Build an aggregate for Pearson's r, which is null with fewer than two pairs or a constant series."""
    r = f"try_divide(regr_sxy({y}, {x}), sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))"
    return f"if({has_variance(x, y)} AND {has_variance(y, x)}, {r}, NULL)"


def slope(x: str, y: str) -> str:
    """Build an aggregate for the least-squares slope of ``y`` on ``x``, which is null if ``x`` is constant."""
    return f"if({has_variance(x, y)}, if({has_variance(y, x)}, regr_slope({y}, {x}), 0), NULL)"


def intercept(x: str, y: str) -> str:
    """Build an aggregate for the least-squares intercept corresponding to ``slope``."""
    return f"regr_avgy({y}, {x}) - {slope(x, y)} * regr_avgx({y}, {x})"


def rounded_sort_key(statistic: str) -> str:
    """Round a statistic so that values differing only by floating-point error sort as ties."""
    return f"round({statistic}, 12)"
