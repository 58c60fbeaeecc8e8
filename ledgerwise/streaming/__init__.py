"""Streaming maintenance of the marts."""
