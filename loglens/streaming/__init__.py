"""Structured Streaming jobs: load the message stream, quarantine rejects
and keep daily tables current as rows arrive, late ones included."""
