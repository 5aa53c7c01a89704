"""Staging, validation, duplicate detection and scoring of leads (the latest contact versions)."""
