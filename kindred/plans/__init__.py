"""End-to-end jobs over the prospecting tables: linking, sales, contacts, modelling."""
