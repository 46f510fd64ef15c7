"""Exact arithmetic on decimal amounts that are stored as doubles.

A sum of doubles depends on the order of the rows, and 0.10 + 0.20 is not 0.30, so ties and thresholds would
change from run to run. Amounts are therefore scaled to whole millionths ("micros") first. Doubles add whole
numbers exactly only up to 2**53, so the high and the low bits are added apart and the total is rounded once. That
holds up to 5e14 currency units per group, and beyond that a sum loses its sixteenth digit instead of overflowing.
Equal fractions give equal doubles. Unlike wide decimals, all of this stays in primitive generated code.
"""

_LOW_RANGE = 2**16


def to_micros(amount: str) -> str:
    """``amount`` in millionths: a whole number, unless the amount really has more than six decimals."""
    scaled = f"({amount}) * 1e6"
    return f"if(rint({scaled}) / 1e6 = ({amount}), rint({scaled}), {scaled})"


def sum_micros(value: str) -> str:
    """Aggregate: the sum of whole millionths, whatever the order of the rows."""
    high = f"rint(({value}) / {_LOW_RANGE}) * {_LOW_RANGE}"
    return f"(sum({high}) + sum(({value}) - {high}))"


def exact_sum(amount: str) -> str:
    """Aggregate: the sum of a decimal amount, whatever the order of its rows."""
    return f"{sum_micros(to_micros(amount))} / 1e6"


def cost_per(spend_micros: str, count: str) -> str:
    """Currency units per counted thing, null on a zero count."""
    return f"try_divide({spend_micros}, ({count}) * 1e6)"


def exact_product(*whole_numbers: str | int) -> str:
    """The product of whole numbers as a 38-digit decimal, null if it needs more digits."""
    product = "1"
    for factor in whole_numbers:
        product = f"try_multiply({product}, try_cast({factor} AS decimal(38, 0)))"
    return product
