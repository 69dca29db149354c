"""Incremental jobs that keep results current as extract rows stream in."""
