"""The loads and marts as restartable Structured Streaming jobs.

Sources are folders of landed Parquet files read as file streams; progress is
kept in a checkpoint folder, so a stopped job resumes where it stopped and a
replayed micro-batch is recognised by its epoch id.
"""
