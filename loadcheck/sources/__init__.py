"""Readers and writers: databases, HTTP endpoints, message logs and warehouse tables."""
