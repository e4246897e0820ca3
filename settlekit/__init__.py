"""Kiosk commission settlement on Apache Spark.

Named jobs live in ``settlekit.jobs``; the building blocks are in ``sources``,
``functions``, ``operators``, ``plans``, ``sinks`` and ``streaming``.
"""

__version__ = "0.1.0"
