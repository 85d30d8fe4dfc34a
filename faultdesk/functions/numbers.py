"""Numeric SQL expressions for exactly rounded ratios and for handling non-finite values."""


def rounded_ratio(numerator: str, denominator: str, scale: int) -> str:
    """Divide two integers and round half away from zero; null if the denominator is zero.

    Uses decimal division because a double stores 1.005 as 1.00499..., which would round down.
    """
    decimal_ratio = f"try_divide(CAST({numerator} AS DECIMAL(20, 0)), {denominator})"
    return f"double(round({decimal_ratio}, {scale}))"


def rounded_mean(value: str, scale: int) -> str:
    """Build an aggregate for the exactly rounded mean of an integer column, ignoring nulls."""
    return rounded_ratio(f"sum({value})", f"count({value})", scale)


def percentage(part: str, total: str) -> str:
    """Compute ``part`` as a percentage of ``total``, rounded to two decimals."""
    return rounded_ratio(f"100 * {part}", total, 2)


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Compute the unrounded ratio, defaulting to 0 where it is undefined."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def finite_or_null(value: str) -> str:
    """Cast a number or boolean to double, replacing NaN and infinity with null."""
    return f"IF(abs(double({value})) < double('Infinity'), double({value}), NULL)"


def deviation(value: str) -> str:
    """Build a population standard deviation aggregate; exactly 0 for a constant or empty column.

    Merging partial aggregates can otherwise give a constant column a deviation of about 1e-17.
    """
    return f"IF(min({value}) < max({value}), stddev_pop({value}), 0D)"


def magnitude_bucket(value: str) -> str:
    """Map ``value`` to a non-decreasing log-scale bucket index, for numbers of unknown range.

    Each bucket spans about 1% of its values' magnitude, so all doubles fit in 150,000 buckets.
    """
    return f"bigint(signum({value}) * log1p(abs({value})) * 100)"
