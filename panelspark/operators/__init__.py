"""Generic, study-independent DataFrame operators that take column names and constants as parameters."""
