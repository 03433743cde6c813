"""Readers, writers and connectors for the warehouse's sources and sinks."""
