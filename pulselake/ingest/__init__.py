"""Ingestion of phone uploads into warehouse tables: change events, landing, notifications, snapshots and loading."""
