"""Column expressions for number and date parsing, rounding, ratios and random sampling."""
