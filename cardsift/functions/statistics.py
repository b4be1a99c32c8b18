"""SQL expression builders for statistics that Spark lacks or defines differently."""

from collections.abc import Sequence

from cardsift.functions import sql

# Lower bound on bin proportions, which keeps the logarithm finite for empty bins.
PSI_FLOOR = 1e-8


def mean(value: str) -> str:
    """Aggregate the mean, clamped to [min, max] so it is exact for a constant column."""
    return f"least(greatest(avg({value}), min({value})), max({value}))"


def variance(value: str) -> str:
    """Aggregate the population variance, which is exactly 0 for a constant column."""
    return f"if(min({value}) = max({value}), 0D, var_pop({value}))"


def skewness(value: str) -> str:
    """Aggregate the bias-corrected skewness: null if n < 3, and 0 for a constant column."""
    n = f"double(count({value}))"
    return f"""case when {n} < 3 then null when min({value}) = max({value}) then 0D
        else skewness({value}) * sqrt({n} * ({n} - 1)) / ({n} - 2) end"""


def kurtosis(value: str) -> str:
    """Aggregate the bias-corrected excess kurtosis: null if n < 4, and 0 for a constant column."""
    n = f"double(count({value}))"
    return f"""case when {n} < 4 then null when min({value}) = max({value}) then 0D
        else (({n} + 1) * kurtosis({value}) + 6) * ({n} - 1) / (({n} - 2) * ({n} - 3)) end"""


def ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide(double({numerator}), {denominator}), 0D)"


def digamma(value: str | int) -> str:
    """Approximate the digamma function of a positive number to about 1e-11.

    The recurrence shifts the argument up by eight so the asymptotic series reaches that accuracy.
    """
    x = f"(double({value}) + 8)"
    series = (
        f"ln({x}) - 1 / (2 * {x}) - pow({x}, -2) / 12 + pow({x}, -4) / 120"
        f" - pow({x}, -6) / 252 + pow({x}, -8) / 240"
    )
    recurrence_terms = " - ".join(
        f"1 / (double({value}) + {offset})" for offset in range(8)
    )
    return f"({series} - {recurrence_terms})"


def yeo_johnson(value: str, power: str) -> str:
    """Apply the Yeo-Johnson transform (Yeo and Johnson 2000) without standardising."""
    exponent = f"if({value} < 0, 2 - {power}, {power})"
    return f"signum({value}) * {box_cox_of_log(f'log1p(abs({value}))', exponent)}"


def box_cox_of_log(log_value: str, exponent: str) -> str:
    """Compute (x^exponent - 1) / exponent from ln(x), returning ln(x) when the exponent is 0."""
    return (
        f"if({exponent} = 0, {log_value}, expm1({exponent} * {log_value}) / {exponent})"
    )


def population_stability_index(baseline_counts: str, counts: str) -> str:
    """Compute the population stability index of two bin count arrays, rounded to six decimals."""
    epsilon = sql.double(PSI_FLOOR)

    def to_proportions(bin_counts: str) -> str:
        total = f"aggregate({bin_counts}, 0L, (total, n) -> total + n)"
        return f"transform({bin_counts}, n -> greatest(n / ({total} + {epsilon}), {epsilon}))"

    terms = f"zip_with({to_proportions(baseline_counts)}, {to_proportions(counts)}, (p, q) -> (q - p) * ln(q / p))"
    return f"round(aggregate({terms}, 0D, (total, term) -> total + term), 6)"


def histogram_quantile(
    quantile: float, bounds: Sequence[float], cum_counts: Sequence[str]
) -> str:
    """Estimate a quantile by linear interpolation within cumulative histogram buckets.

    `cum_counts` holds one cumulative count per bound, followed by the total. The first bucket
    starts at 0, and a quantile beyond the last bound is clamped to that bound.
    """
    rank = f"({sql.double(quantile)} * {cum_counts[-1]})"
    cases = [f"when {cum_counts[-1]} = 0 then null"]
    lower, prev_count = sql.double(0), "0"
    for upper, cum_count in zip(map(sql.double, bounds), cum_counts):
        offset = f"({upper} - {lower}) * ({rank} - {prev_count}) / ({cum_count} - {prev_count})"
        cases.append(f"when {cum_count} >= {rank} then {lower} + {offset}")
        lower, prev_count = upper, cum_count
    return f"case {' '.join(cases)} else {lower} end"
