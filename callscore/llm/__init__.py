"""Operators that prepare text corpora for language-model training."""

from callscore.session import ship_library

ship_library()
