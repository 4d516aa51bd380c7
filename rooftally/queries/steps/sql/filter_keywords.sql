SELECT id, snapshot_date, title
FROM apartment_history
WHERE regexp_matches(lower(title), 'horea|central|centru|andrei muresanu|gruia')
  AND lower(title) NOT LIKE '%semicentral%'
