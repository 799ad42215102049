"""Restartable end-to-end jobs that run the individual loads in dependency order."""
