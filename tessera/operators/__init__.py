"""Operators of the private-analytics pipeline: sampling, cells, release, evaluation."""
