"""Schemas, readers, and the tables maintained by jobs."""
