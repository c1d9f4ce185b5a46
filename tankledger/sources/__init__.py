"""Readers and writers for input tables, raw API responses, the warehouse and exports."""
