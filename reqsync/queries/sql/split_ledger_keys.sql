SELECT job_id,
       try_cast(regexp_extract(client_req_number, '^[0-9]{1,18}$') AS BIGINT) AS strict_number,
       strict_number IS NULL AS set_aside,
       try_cast(regexp_extract(client_req_number, '^([0-9]{1,18})(\.0)?$', 1) AS BIGINT)
           AS lenient_number,
       if(length(client_req_number) > 4 AND NOT contains(client_req_number, 'R'),
              'JR_' || client_req_number, client_req_number) AS text_key
FROM job_ledger
