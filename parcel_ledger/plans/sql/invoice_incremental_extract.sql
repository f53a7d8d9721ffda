SELECT
    invoice_number, account_number, tracking_number, invoice_date, transaction_date, shipment_date,
    charge_description, net_amount, import_time, is_new
FROM nightly_snapshot
