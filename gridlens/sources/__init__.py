"""Readers and writers for the meter-data tables and the trained artifacts."""
