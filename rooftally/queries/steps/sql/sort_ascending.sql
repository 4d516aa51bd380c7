SELECT row_number() OVER (ORDER BY price_per_sqm, id, website, shown) AS rank_no, *
FROM {{select_columns}} AS shown
