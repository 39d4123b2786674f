"""Inputs: table scans, file and topic streams, literal data and generated readings."""
