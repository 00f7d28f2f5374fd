"""Column expressions shared by the hotel model and its reports."""
