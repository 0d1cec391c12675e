"""Management reporting on countries, branches, customers and transactions."""
