"""Composite dataflows: refine, stage, load the warehouse, check quality and report."""
