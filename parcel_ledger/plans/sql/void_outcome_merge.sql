SELECT tracking_number, status, updated_at, account_number, error_message FROM merged_state
