SELECT * FROM calls SEMI JOIN customer_info USING (unique_customer_identifier)
