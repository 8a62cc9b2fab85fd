"""Runnable jobs: each takes a session and the folder of the service tables."""
