-- The table `input` with its missing building types inferred.
WITH decided AS (
    SELECT *, CASE WHEN building_type IS NOT NULL THEN NULL
                   WHEN construction_year > 1970 THEN 1
                   WHEN regexp_matches(lower(title), 'horea|central|centru|andrei muresanu|gruia')
                        AND lower(title) NOT LIKE '%semicentral%' THEN 2
                   WHEN regexp_matches(lower(title), 'bloc de apartamente|casa / vila|casa/vila') THEN 3
                   WHEN lower(title) LIKE '%penthouse%' THEN 4 END AS rule_no
    FROM input
)
SELECT * REPLACE (
    CASE WHEN rule_no IS NULL THEN building_type
         WHEN rule_no = 2 OR (rule_no = 3 AND lower(title) NOT LIKE '%bloc de apartamente%')
         THEN 'casa/vila' ELSE 'bloc de apartamente' END AS building_type
)
FROM decided
