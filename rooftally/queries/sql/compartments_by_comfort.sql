SELECT compartments,
       count(*) FILTER (comfort = 'lux') AS comfort_lux, count(*) FILTER (comfort = '1') AS comfort_1,
       count(*) FILTER (comfort = '2') AS comfort_2, count(*) FILTER (comfort = '3') AS comfort_3,
       CASE compartments WHEN 'decomandat' THEN comfort_lux + comfort_1
            WHEN 'semidecomandat' THEN comfort_2 ELSE comfort_3 END
           / nullif(comfort_lux + comfort_1 + comfort_2 + comfort_3, 0) AS agreement
FROM (VALUES ('decomandat'), ('semidecomandat'), ('nedecomandat')) AS layouts (compartments)
LEFT JOIN {{tidy_categories}} USING (compartments)
GROUP BY compartments
