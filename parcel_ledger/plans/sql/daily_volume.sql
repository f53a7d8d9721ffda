SELECT transaction_day, shipment_day, count(*) AS line_count, count(DISTINCT carrier_number) AS carrier_numbers
FROM parsed_lines
GROUP BY transaction_day, shipment_day
