"""Restartable file-streaming jobs that serve requests, apply changes and aggregate traffic."""
