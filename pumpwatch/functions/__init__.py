"""Column functions: time parsing, value normalisation and the JSON record codec."""
