WITH input AS (SELECT * FROM apartment_history WHERE snapshot_date = '2020-09-29'),
verdicts AS (SELECT passes, unnest([1, 2, 3, 4, 5, 6]) AS rule_no FROM {{rule_verdicts}})
SELECT rule_no, ['area', 'year', 'parking', 'price', 'floor', 'place'][rule_no] AS rule_name,
       count(*) FILTER (passes[rule_no]) AS rows_passing,
       count(*) FILTER (list_bool_and(passes[:rule_no])) AS rows_left,
       count(*) FILTER (NOT passes[rule_no] AND list_sum(passes::INT[]) = 5) AS rows_failing_alone
FROM verdicts
GROUP BY rule_no
