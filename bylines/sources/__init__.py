"""Data sources and sinks: raw tables, the registry, warehouse tables and scratch storage."""
