SELECT * EXCLUDE (location), location.lat, location.lon, row_number() OVER (ORDER BY tx_id DESC) AS row_no
FROM card_transactions
QUALIFY row_no <= 100
