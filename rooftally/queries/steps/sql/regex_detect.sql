SELECT id, snapshot_date, website, contains(website, 'baciu') AS in_baciu,
       contains(website, 'apahida') AS in_apahida, contains(website, 'floresti') AS in_floresti,
       contains(website, 'becas') AS in_becas, contains(website, 'exterior') AS in_exterior,
       contains(website, 'sopor') AS in_sopor, contains(website, 'sannicoara') AS in_sannicoara
FROM apartment_history
