"""starloom: load nested operational documents into a star-schema warehouse with Spark.

The package is domain-neutral DataFrame code (``sources``, ``functions``,
``operators``) plus declarative models and jobs (``plans``) and continuous
loads (``streaming``). The hospital model in :mod:`starloom.plans.hospital`
is the worked example: 29 dimensions and four facts.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
