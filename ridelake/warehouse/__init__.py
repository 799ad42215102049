"""Star schema with a ride fact table and four dimensions, plus its loads and reports."""
