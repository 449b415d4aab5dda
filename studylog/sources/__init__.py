"""Readers and writers for export files, flat tables, releases and batch logs."""
