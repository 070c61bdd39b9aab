"""Readers, writers and catalog registration for the film tables."""
