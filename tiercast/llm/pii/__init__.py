"""PII detection by weak supervision, using only built-in column functions.

``kinds`` defines the PII kinds, ``labelers`` finds candidate spans and votes on them, ``model``
trains classifiers from the votes, and ``detect`` applies the classifiers to documents.
"""
