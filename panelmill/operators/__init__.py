"""Reusable DataFrame operators for panel data: tables with one row per `date` and `ticker`."""
