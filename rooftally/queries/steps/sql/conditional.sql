SELECT id, snapshot_date, vat, (vat = 'TVA')::INT * 0.19::DOUBLE AS vat_rate FROM apartment_history
