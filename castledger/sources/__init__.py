"""Data sources and sinks: CSV exports, topics, raw snapshots and warehouse tables."""
