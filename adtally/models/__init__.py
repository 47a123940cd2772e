"""Models trained on historical delivery: click rates, forecasts, weekly patterns and mapping suggestions."""
