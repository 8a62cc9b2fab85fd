"""callscore: Spark jobs that turn call transcripts into checked scores.

Speech segments of earnings calls are stitched into one transcript per call,
translated and scored by a pluggable language-model backend, summarized into
reports, and measured against an append-only log of blind human reviews.
Every step is a DataFrame job; ``callscore.plans`` holds the runnable jobs,
``callscore.operators`` the DataFrame-to-DataFrame building blocks.
"""

__version__ = "0.1.0"
