"""Readers for the tables the jobs consume."""

from tessera.sources.tables import read_table

__all__ = ["read_table"]
