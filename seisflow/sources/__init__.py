"""Readers for feed documents, input tables, seed lookups and calendars."""
