"""Readers of the desk's input tables and the store the jobs write to."""
