"""Structured Streaming jobs: Bronze ingestion, validation and Gold upkeep as files arrive."""
