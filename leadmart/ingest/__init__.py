"""Ingestion of landed CRM API pages into the raw contact table, and ingestion reports."""
