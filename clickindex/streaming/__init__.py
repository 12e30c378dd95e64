"""Structured Streaming versions of the click-rate and traffic reports."""
