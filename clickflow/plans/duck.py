"""SQL fragments, in DuckDB's dialect, shared by the reference SQL of the jobs.

They restate the raw action record's rules: a click has a click id other than -1,
a list field holds a list unless it is NULL, empty or the text 'null', and list
elements are trimmed with empty and non-integer elements skipped.
"""

CLICK = "(click_category_id IS NOT NULL AND click_category_id <> -1)"


def has_list(col: str) -> str:
    return f"({col} IS NOT NULL AND {col} <> '' AND {col} <> 'null')"


def ids(col: str) -> str:
    return (f"list_filter(list_transform(string_split({col}, ','), "
            f"lambda e: TRY_CAST(trim(e) AS BIGINT)), lambda e: e IS NOT NULL)")


ORDER = has_list("order_category_ids")
PAY = has_list("pay_category_ids")

# A valid ad message and its fields.
AD_VALID = "coalesce(regexp_matches(value, '^[0-9]+ [^ ]* [^ ]* [0-9]+ [0-9]+$'), false)"

VALID_CLICKS = f"""
  SELECT topic, topic_partition, msg_offset, arrival_time,
         timezone('UTC', make_timestamp(CAST(split_part(value, ' ', 1) AS BIGINT) * 1000)) AS event_time,
         split_part(value, ' ', 2) AS area, split_part(value, ' ', 3) AS city,
         CAST(split_part(value, ' ', 4) AS BIGINT) AS user_id,
         CAST(split_part(value, ' ', 5) AS BIGINT) AS ad_id,
         CAST(split_part(value, ' ', 1) AS BIGINT) AS event_ms
  FROM (SELECT DISTINCT ON (topic, topic_partition, msg_offset) * FROM ad_messages
        ORDER BY topic, topic_partition, msg_offset, arrival_time)
  WHERE {AD_VALID}
"""
