"""Generic DataFrame operators: column names and parameters in, DataFrame out."""
