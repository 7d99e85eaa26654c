SELECT line_no, row_number() OVER (ORDER BY saved_timestamp DESC NULLS LAST, line_no) AS recency_rank,
    * EXCLUDE (line_no, line)
FROM log_records
