"""Inputs and outputs: study tables, CSV uploads and files, stored result tables."""
