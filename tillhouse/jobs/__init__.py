"""Scheduled jobs: per-layer publishing, the full refresh and the reporting workflow."""
