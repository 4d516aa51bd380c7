SELECT * FROM {{sort_ascending}} WHERE rank_no <= 10
