"""Readers for the raw tables and file formats, and the sinks jobs write to."""
