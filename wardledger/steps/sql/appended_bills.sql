FROM pharmacy_bills
