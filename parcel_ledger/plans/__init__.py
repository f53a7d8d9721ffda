"""Batch jobs. Each job reads its source tables, transforms them, writes its outputs and returns its main DataFrame."""
