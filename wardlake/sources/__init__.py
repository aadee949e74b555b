"""Utilities for reading and safely writing files and tables."""
