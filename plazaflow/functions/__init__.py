"""Column expressions for strings, HTML, numbers, dates and plaza names. Invalid input yields null, never an error."""
