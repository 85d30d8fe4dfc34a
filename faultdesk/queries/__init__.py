"""Query entry points with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` holds the source tables (see ``faultdesk.sources.feeds``). Queries that write tables
use a temporary lakehouse on the cluster's shared storage, so running one never affects a
deployment. The ``sql`` folder holds independent reference SQL for most queries, used by the tests.
"""
