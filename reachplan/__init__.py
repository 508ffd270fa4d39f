"""Capacity-limited SMS outreach planning on Spark.

The package lands raw intake, VIP-arrival and outcome feeds, reduces them to
one current record per patient, decides who may be contacted, scores and ranks
patients, and plans weekly dispatch batches under weekly and cumulative caps.
Every step is a DataFrame function; I/O lives at the edges (``sources`` and the
writers in ``plans.pipeline``).

Subpackages:

* ``functions`` - column expressions (phone validity, scoring, trimming).
* ``operators`` - reusable relational building blocks (latest row per key,
  upsert, distributed ranking, key and rule checks).
* ``sources`` - declared schemas, table readers, CSV feeds and layer writers.
* ``plans`` - the silver, gold, dispatch, quality and report jobs.
* ``streaming`` - Structured Streaming landing and state maintenance.
"""

from reachplan.config import CampaignRules, RunParams

__all__ = ["CampaignRules", "RunParams"]
