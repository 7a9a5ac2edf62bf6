"""Keyed DataFrame -> DataFrame operators; every one works on all groups at once."""
