"""Ingestion jobs for raw payloads stored one per row: whole CSV files, JSON envelopes and API responses."""
