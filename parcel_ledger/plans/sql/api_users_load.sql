SELECT * FROM flat_users
