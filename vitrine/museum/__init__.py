"""The museum collection model built from the generic operators."""
