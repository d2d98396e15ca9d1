"""Incremental roster updates from change feeds, without a new full extract."""
