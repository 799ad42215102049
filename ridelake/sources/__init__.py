"""Readers and writers for the operational tables, raw files, stored tables and databases."""
