"""Readers and writers of raw collection data and the Bronze envelope."""
