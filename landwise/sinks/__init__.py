"""Sinks: catalog tables, CSV extracts and byte-exact file copies."""
