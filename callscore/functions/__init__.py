"""Column-level helpers: text, numbers in replies, templates and labels."""
