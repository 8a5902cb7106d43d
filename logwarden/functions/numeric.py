"""SQL expressions for flags, rounding, ratios and means."""


def flag(condition: str) -> str:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return f"if({condition}, 1, 0)"


def round_half_even(value: str, decimals: int) -> str:
    """Scale the double, round half to even and scale back, as NumPy does.

    Spark's ``round`` and ``bround`` use a double's decimal representation and differ on near-ties.
    Adding zero normalizes -0.0 to 0.0.
    """
    scale = 10**decimals
    return f"(rint(({value}) * {scale}) / {scale} + 0D)"


def ratio(numerator: str, denominator: str) -> str:
    """Return the quotient, or null if the denominator is 0."""
    return f"try_divide({numerator}, {denominator})"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return the quotient, or 0 if the denominator is 0 or either operand is null."""
    return f"coalesce({ratio(numerator, denominator)}, 0D)"


def stable_mean(value: str) -> str:
    """Compute a mean that is bit-identical for any row order. Doubles must be below 10,000."""
    return f"(double(sum(cast({value} AS decimal(28, 24)))) / count({value}))"


def mean_of_tenths(value: str) -> str:
    """Average values with one decimal place, summing as integers so equal means match exactly."""
    return ratio(f"sum({tenths(value)})", f"10 * count({value})")


def tenths(value: str) -> str:
    """Convert a value with one decimal place to an integer number of tenths."""
    return f"bigint(rint({value} * 10))"
