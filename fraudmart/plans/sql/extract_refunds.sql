SELECT r.*, payment_method, payment_provider, bank_account AS customer_bank_account
FROM refund_records r
LEFT JOIN (FROM payments SEMI JOIN shop_orders USING (order_id)) USING (order_id)
LEFT JOIN customers USING (customer_id)
