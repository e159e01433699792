"""Sinks for job output: tables, reports, exports and the remote service."""
