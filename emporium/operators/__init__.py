"""Generic DataFrame operators used by the warehouse and the reports."""
