"""Query plan patterns that keep tasks small regardless of key skew."""
