"""Sales, customer, inventory and basket analytics that supplement the ten business reports."""
