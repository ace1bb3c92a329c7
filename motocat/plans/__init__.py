"""Composed jobs: each reads the input tables under one folder, runs the
operators, writes its outputs where it is a sink, and returns a DataFrame."""
