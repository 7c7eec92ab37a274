"""Scalar column expressions: every function returns a native ``Column``."""
