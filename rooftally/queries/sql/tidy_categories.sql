WITH input AS (SELECT *, id AS id_as_written FROM apartment_history)
SELECT id_as_written AS id, snapshot_date,
       CASE compartments WHEN 'vagon' THEN 'nedecomandat' WHEN 'circular' THEN 'semidecomandat'
            ELSE compartments END AS compartments,
       comfort
FROM {{trimmed_text}}
