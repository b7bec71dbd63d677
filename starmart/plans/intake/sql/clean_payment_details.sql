SELECT * FROM payment_details
