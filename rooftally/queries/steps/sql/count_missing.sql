SELECT count(*) - count(COLUMNS(* EXCLUDE (loaded_at))) FROM apartment_history
