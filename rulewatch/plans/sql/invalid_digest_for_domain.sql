SELECT * FROM $invalid_digest WHERE domain = 'BILLING'
