SELECT id, first_name, last_name, first_name || ' ' || last_name AS name FROM customers
