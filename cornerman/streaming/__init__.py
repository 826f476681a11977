"""Structured Streaming forms of the bout refresh and the odds merge."""
