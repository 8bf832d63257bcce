"""Scans of landed feed files and warehouse tables, and the writers for them."""
