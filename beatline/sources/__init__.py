"""Schemas, readers of tables, CSV exports and the incident feed, and result stores."""
