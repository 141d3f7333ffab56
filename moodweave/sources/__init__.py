"""Readers, validation and quarantine, and stage writers."""
