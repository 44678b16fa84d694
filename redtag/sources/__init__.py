"""Readers and writers for input tables, persisted state, scratch tables and text feeds."""
