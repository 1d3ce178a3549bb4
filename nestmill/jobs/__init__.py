"""Whole jobs. Each module has a ``run`` function and is a script for ``spark-submit``."""
