"""Whole jobs. Each public job takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is the folder holding the project's Parquet tables
(``raw_videos.parquet``, ``category_list.parquet`` and so on). Jobs that write
put their output under a fresh folder inside the shared work folder named by
``spark.checkpoint.dir`` and return what they read back.
"""
