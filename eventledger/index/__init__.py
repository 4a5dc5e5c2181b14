"""Indexing of raw logs into typed event tables."""
