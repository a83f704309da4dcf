"""Jobs and reports, each a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding the landed tables as ``<name>.parquet``:
``bar_feed``, ``index_frames``, ``watchlist`` and ``view_requests``.
"""
