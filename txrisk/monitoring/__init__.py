"""Operational monitoring: metric grids, rates, quantiles, alert rules and business counters."""
