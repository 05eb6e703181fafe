"""Reusable fragments of the DuckDB SQL that states what the jobs compute.

The model definitions below restate, in plain SQL over the stored tables, what
the Spark jobs compute; tests run them in DuckDB and compare. Statements with durations
call ``duration_seconds(text)``, a function that the connection has to provide.
"""

TITLE_OK = r"regexp_full_match(trim(title, ' '), '[\x09-\x0D\x20-\x7E\x{0410}-\x{044F}]+')"

CLEAN_WHERE = f"""video_id IS NOT NULL AND channel_id IS NOT NULL AND published_at IS NOT NULL
  AND view_count >= 0 AND coalesce({TITLE_OK}, false)"""

# Topic elements of a JSON array column tc as JSON texts, and hosts in first-seen order.
TOPIC_RAW = """CASE WHEN json_valid(topic_categories) AND json_type(topic_categories) = 'ARRAY'
       THEN list_transform(json_extract(topic_categories, '$[*]'), lambda x: x::VARCHAR)
       ELSE []::VARCHAR[] END"""

HOSTS = r"""list_transform(topic_categories_raw, lambda x:
        regexp_extract(json_extract_string(x::JSON, '$'), '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1))"""

FIRST_SEEN = "list_filter(h, lambda x, i: list_position(h, x) = i)"
