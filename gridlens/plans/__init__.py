"""Composite jobs: ingest and cleaning, corrections, training and scoring."""
