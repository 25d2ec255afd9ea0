"""Migrate the legacy system's CSV exports into the store or a SQL database."""
