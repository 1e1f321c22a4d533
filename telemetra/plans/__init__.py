"""Analytical queries and dashboard series over refined frames."""
