SELECT * FROM {{shortlist_full}} WHERE rank_no <= 10
