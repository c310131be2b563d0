"""Column expressions for amounts, dates, text and ERP conventions, using only Spark built-ins."""
