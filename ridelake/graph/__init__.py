"""The property graph of districts, stations, locks, vehicles, users and rides."""
