"""Fenceline: prepare, explore and segment large tables with PySpark.

* :mod:`fenceline.functions` provides column expressions.
* :mod:`fenceline.sources` reads and writes tables.
* :mod:`fenceline.operators` provides general-purpose DataFrame operators.
* :mod:`fenceline.plans` composes them into batch jobs for the property, customer and flower datasets.
* :mod:`fenceline.streaming` updates the same results incrementally as rows arrive.
"""

__version__ = "0.1.0"
