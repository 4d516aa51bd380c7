SELECT id, snapshot_date, price, vat,
       CASE WHEN vat = 'TVA' THEN price + price * 0.19 WHEN vat <> 'TVA' THEN price END AS total_price
FROM apartment_history
