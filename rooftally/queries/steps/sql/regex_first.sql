SELECT id, snapshot_date, title,
       try_cast(regexp_extract(title, '(?i)\b([1-9]\d?) camer', 1) AS DOUBLE) AS stated_rooms,
       try_cast(regexp_extract(title, '(?i)\b([1-9]\d\d?)([.,]\d+)? mp\b', 1) AS DOUBLE) AS stated_area
FROM apartment_history
