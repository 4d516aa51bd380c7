SELECT compartments,
       list_position(['decomandat', 'circular', 'semidecomandat', 'nedecomandat'], compartments)
           AS compartments_rank,
       count(*) AS row_count
FROM apartment_history
GROUP BY compartments
