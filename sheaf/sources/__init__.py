"""Inputs and outputs: stored tables, delivered text lines, and report files."""
