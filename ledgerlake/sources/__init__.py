"""Readers for the input tables and the watched intake folder."""
