"""Fixtures shared by the tests; the helpers live in ``support``."""

from support import odd_dir, small_dir, spark

__all__ = ["odd_dir", "small_dir", "spark"]
