SELECT export_date, requisition_number,
       CASE WHEN contains(full_time_part_time, 'Full') THEN 'FT'
            WHEN contains(full_time_part_time, 'Part') THEN 'PT' ELSE '' END AS shift_code,
       CASE WHEN contains(requisition_title, 'PRN') THEN 'PRN' WHEN per_diem = 'Yes' THEN 'Per Diem'
            WHEN shift_code = 'FT' THEN 'Full Time' WHEN shift_code = 'PT' THEN 'Part Time'
            ELSE '' END AS fte,
       CASE WHEN weekly_hours = '40' THEN 'Full Time' WHEN per_diem = 'Yes' THEN 'Per Diem'
            WHEN contains(requisition_title, 'PRN') THEN 'PRN' ELSE 'Part Time' END AS fte_by_hours,
       if(classification = 'Nonexempt', 'Non-Exempt', classification) AS flsa,
       if(requisition_type = 'Pipeline', 'Pipeline', 'RPO') AS record_type
FROM feed_b
