"""Axes, drivers and quadrants of the sourcing matrix."""

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import array_position, expr, from_json, get, lit, nullif


class Driver(NamedTuple):
    """A weighted measure that contributes to an item's score on one axis of the matrix."""

    column: str
    short_name: str
    axis: str
    weight: float
    inverted: bool = False

    def oriented(self, value: str) -> str:
        """Return SQL for ``value``, negated if the driver is inversely related to its axis."""
        return f"(-{value})" if self.inverted else value


AXES = ("risk", "impact")

# The weight of each measure on its axis. Fewer qualified suppliers mean more risk.
DRIVERS = (
    Driver("num_qualified_suppliers", "suppliers", "risk", 0.30, inverted=True),
    Driver("avg_lead_time_days", "lead_time", "risk", 0.20),
    Driver("single_source_flag", "single_source", "risk", 0.20),
    Driver("geopolitical_risk_index", "geopolitical", "risk", 0.15),
    Driver("market_volatility_index", "volatility", "risk", 0.15),
    Driver("annual_spend_usd", "spend", "impact", 0.45),
    Driver("pct_of_total_category_spend", "category_share", "impact", 0.30),
    Driver("switching_cost_score", "switching_cost", "impact", 0.25),
)
DRIVER_COLUMNS = tuple(driver.column for driver in DRIVERS)

# Quadrant names. Each name's index is its class code in prediction logs.
QUADRANTS = ("Bottleneck", "Leverage", "Non-Critical", "Strategic")
BOTTLENECK, LEVERAGE, NON_CRITICAL, STRATEGIC = QUADRANTS
HIGH_RISK_QUADRANTS = (BOTTLENECK, STRATEGIC)

# Report placeholders for items that are not in the portfolio yet, have no score, or have no label.
NEW = "New"
UNSCORED = "Unscored"
UNLABELLED = "Unlabelled"


def axis_score(
    axis: str, scale_fn: Callable[[Driver], str], drivers: Sequence[Driver] = DRIVERS
) -> Column:
    """Compute the weighted sum of an axis's drivers.

    ``scale_fn`` returns the SQL expression for a driver normalized to a common scale.
    """
    terms = [
        f"{driver.weight}D * {scale_fn(driver)}"
        for driver in drivers
        if driver.axis == axis
    ]
    return expr(" + ".join(terms))


def assign_quadrant(high_risk: Column, high_impact: Column) -> Column:
    """Map the risk and impact flags to a quadrant; return null if either flag is null."""
    quadrant_lookup = expr(f"array{(NON_CRITICAL, LEVERAGE, BOTTLENECK, STRATEGIC)}")
    return get(quadrant_lookup, high_risk.cast("int") * 2 + high_impact.cast("int"))


def class_name(code: Column, classes: Sequence[str] = QUADRANTS) -> Column:
    """Map a class code to its name; return null for a null or unknown code."""
    return get(_name_array(classes), code)


def class_code(name: Column, classes: Sequence[str] = QUADRANTS) -> Column:
    """Return the zero-based index of ``name`` in ``classes``, or null if it is null or unknown."""
    return (nullif(array_position(_name_array(classes), name), lit(0)) - 1).cast("int")


def _name_array(classes: Sequence[str]) -> Column:
    """Build the array of class names from a single literal, regardless of the number of classes."""
    return from_json(lit(json.dumps(list(classes))), "array<string>")
