"""Analyses implemented as DataFrame transformations. Each processes all detectors at once."""
