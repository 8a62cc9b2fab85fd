"""DataFrame-to-DataFrame operators of the scoring service."""
