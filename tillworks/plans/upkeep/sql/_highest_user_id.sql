SELECT greatest(0, (SELECT max(id) FROM shop_users), (SELECT max(id) FROM incoming_users))
