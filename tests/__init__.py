"""Tests for the eventledger library."""
