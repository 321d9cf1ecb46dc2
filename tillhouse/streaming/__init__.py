"""Incremental jobs. Each run processes new data since its checkpoint exactly once, then stops."""
