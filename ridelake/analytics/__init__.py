"""Demand, station, fleet and rider analytics over the operational tables."""
