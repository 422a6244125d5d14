"""Structured Streaming consumers of version logs: state, link refreshes and provider publishing."""
