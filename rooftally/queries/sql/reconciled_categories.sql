-- The table `input` with its text trimmed and its categories recoded, cross-filled and ranked.
WITH recoded AS (
    SELECT * REPLACE (
        CASE WHEN compartments = 'vagon' THEN 'nedecomandat'
             WHEN compartments = 'circular' THEN 'semidecomandat'
             WHEN compartments IS NOT NULL THEN compartments
             WHEN comfort IN ('lux', '1') THEN 'decomandat'
             WHEN comfort = '2' THEN 'semidecomandat'
             WHEN comfort = '3' THEN 'nedecomandat' END AS compartments
    )
    FROM {{trimmed_text}}
), ranked AS (
    SELECT *,
           list_position(['decomandat', 'semidecomandat', 'nedecomandat'], compartments)
               AS compartments_rank,
           list_position(['lux', '1', '2', '3'], coalesce(comfort, compartments_rank::VARCHAR))
               AS comfort_rank
    FROM recoded
)
SELECT * REPLACE (
    CASE WHEN compartments_rank IS NOT NULL THEN compartments END AS compartments,
    ['lux', '1', '2', '3'][comfort_rank] AS comfort
)
FROM ranked
