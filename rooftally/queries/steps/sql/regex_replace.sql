SELECT id, snapshot_date, title,
       trim(regexp_replace(title, '[ \t\r\n]+', ' ', 'g'), ' ') AS one_line
FROM apartment_history
