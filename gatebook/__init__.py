"""Login auditing for a fleet of database servers, on Apache Spark.

Gatebook turns exported trace events into a connection inventory (who connects to what, with first
and last seen times) and a failed-login log, and uses them for access and threat analysis.
"""

__version__ = "0.1.0"
