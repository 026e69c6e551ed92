"""One callable per query: ``job(spark, folder) -> DataFrame``.

``folder`` holds the feed tables as ``<table>.parquet``.  The jobs in
``computed`` only read; the jobs in ``written`` also write to the store,
logs or files, under a new folder of the shared checkpoint location.
"""
