"""Schemas and readers for the panels and the raw report feeds."""
