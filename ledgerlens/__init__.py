"""Invoice checking against vendor records, as PySpark DataFrame plans.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame
operators), ``sources`` (readers, writers and keyed tables), ``plans``
(reports and jobs over stored tables) and ``streaming`` (streaming jobs).
"""

__version__ = "0.1.0"
