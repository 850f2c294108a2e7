"""Runnable jobs: each reads a folder of input tables and composes operators."""
