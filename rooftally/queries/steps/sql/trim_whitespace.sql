SELECT id, snapshot_date, compartments, trim(compartments, e' \t\r\n') AS without_blanks,
       regexp_replace(compartments, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS without_white_space
FROM apartment_history
