"""Typed table sources and result sinks."""
