"""clickindex: ad-log click attribution and text-corpus indexing on Spark.

Two families of jobs share one package:

* Ad logs: raw impression and click log lines are parsed, classified and
  attributed to each other, then rolled up into click-through-rate reports.
* Text corpus: files are split into lines and tokens, indexed, searched and
  profiled.

Every job is a composition of DataFrame operators; see ``clickindex.plans`` for
the ready-made reports and ``clickindex.operators`` for the building blocks.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
