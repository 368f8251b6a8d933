"""SQL expression builders for means and z-scores.

Scores are long expressions that jobs build repeatedly. Parsing one SQL string is much faster than
composing Column objects, each of which requires several JVM calls.
"""

# Added to a standard deviation before dividing, so that a constant column has a z-score of 0.
MIN_STDDEV = 1e-9


def double_literal_sql(value: float | None) -> str:
    """Return a full-precision SQL double literal for ``value``."""
    return "double(NULL)" if value is None else f"double('{value!r}')"


def bounded_mean_sql(value: str) -> str:
    """Return a SQL aggregate for the mean, clamped to the range of the values.

    Floating-point rounding can make the mean of a constant column differ slightly from the
    constant, and dividing that error by ``MIN_STDDEV`` would give a z-score far from 0.
    """
    return f"least(greatest(avg({value}), min({value})), max({value}))"


def zscore(value: str, mean: str, stddev: str) -> str:
    """Return a SQL expression for the z-score of ``value``."""
    return f"(({value} - {mean}) / ({stddev} + {double_literal_sql(MIN_STDDEV)}))"
