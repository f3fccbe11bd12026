"""Streaming views of the timing log as batch runs append to it."""
