SELECT code, label, category FROM vehicle_codes
