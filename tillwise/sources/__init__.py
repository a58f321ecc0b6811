"""Readers and writers for input tables, feed formats, warehouse tables and scratch storage."""
