SELECT export_date, business_unit, count(*) AS row_count,
       count(*) FILTER (
           current_phase = 'Open' AND current_state IN ('Posted', 'Unposted', 'Not Posted')
           OR current_phase = 'Job formatting' AND current_state = 'In Progress') AS open_rows,
       count(*) FILTER (received_at::DATE > export_date) AS late_rows,
       max(received_at) AS last_received_at
FROM feed_b GROUP BY ALL
