"""newsflow: a Spark-native headline pipeline and its analytics.

Landed listing pages become first-seen news events on a topic; topic records are
classified and upserted into a keyed store; the store's put log feeds dashboard
metrics, feeds, audits and model evaluation. Every step is a DataFrame or
Structured Streaming job, shared between batch and stream use.
"""

from newsflow.session import local_session, work_root

__all__ = ["local_session", "work_root"]
