"""padron: Spark-native analytics for administrative records.

Two domains are covered: university applications (``postulantes`` and the raw
delimited files they arrive in) and municipal service charges
(``arbitrios_jm``).  Every analysis is a pure ``DataFrame -> DataFrame``
function built from Spark's own expressions, so Catalyst prunes columns,
pushes filters into the scan and plans the shuffles; ``padron.jobs`` wires the
analyses to tables stored as parquet.
"""

__all__ = []
