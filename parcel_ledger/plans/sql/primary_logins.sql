SELECT account_key, primary_key_for_updating, account_type, username, usable_logins FROM best_logins
